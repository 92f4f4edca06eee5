"""Main text, web archives and close vectors on small made-up inputs."""

from __future__ import annotations

import gzip
import hashlib
import math
import random

import pyarrow as pa
import pytest

from urbancarbon.llm import vectors, warc
from urbancarbon.llm.maintext import extract_main_text, main_text

LONG = "A long paragraph with enough words in it to count as real text, and then some more of them."

LINKS = "<div class=box>" + "".join(f"<a href=/{i}>Other story {i}</a> " for i in range(9)) + "</div>"
COMMENT = f"<article class=comment-body><p>{LONG}</p></article>"

#: Made-up pages and the article that a reader would see.
PAGES = {
    None: "", "": "", "no markup &amp; one line": "no markup & one line", "<p>one<p>two": "one\ntwo",
    "<body><nav><a href=/>Home</a></nav></body>": "",
    f"<html><head><title>t</title><style>p{{}}</style></head><body><header><h2>Site</h2></header><article><header><h1>Title</h1></header><p>{LONG}<br>more&nbsp;text</p>"
    f"<div class='ad-slot'>Buy</div><p>Short.</p><footer>by us</footer></article><aside>{LONG}</aside><script>if (a < b) '</p>'</script></body></html>": f"Title\n{LONG} more text\nShort.",
    f"<body class=has-sidebar><div id=topMenu><a href=/>Home</a></div><div class='wrap with-sidebar'><h1>T</h1><div><p>{LONG}</p><ul><li>one<li>two</ul><p>{LONG} <a href=x>link</a></p></div></div>"
    f"<div class=cookie-notice>{LONG}</div><section id=comments><p>{LONG}</p></section><form>Name</form><p hidden>{LONG}</p></body>": f"T\n{LONG}\none\ntwo\n{LONG} link",
    f"<article><h1>Cut</h1><p>{LONG}<!-- open <p>x</p>": f"Cut\n{LONG}",
    # Only an attribute hides a part, not a word in the value of another one.
    f"<article><p title='a hidden gem'>{LONG}</p><div class='mt-4 hidden md:block'>Two</div><p title='set display:none'>Three</p><p title=\"x class=menu\">Four</p>"
    f"<p class=a hidden>5</p><p aria-hidden='true'>6</p><p style='color:red; display: none'>7</p><p HIDDEN=''>8</p></article>": f"{LONG}\nTwo\nThree\nFour",
    # Boxes of links beside the article stay out, however many parts lie around it.
    f"<body><div id=page><div id=content><article><h1>T</h1><p>{LONG}</p><p>{LONG}</p><p>Short.</p></article>{LINKS}</div>{LINKS}</div></body>": f"T\n{LONG}\n{LONG}\nShort.",
    f"<body><div id=page><div id=content><article><p>{LONG}</p></article>{LINKS}</div>{LINKS}</div></body>": LONG,
    f"<body><div id=page><div id=content><div><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div>{LINKS}</div></div></body>": f"T\n{LONG}\n{LONG}",
    # A marked part with most of the text is a frame around the article; what is marked inside it still stays out.
    f"<body><form id=f><div class=menu><a href=/>Home</a></div><div><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar>{LONG}</div><div class=footer>by us</div></form></body>": f"T\n{LONG}\n{LONG}",
    f"<body><div class='page-with-sidebar'><div><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div></body>": f"T\n{LONG}\n{LONG}",
    "<body>" + f"<div class='elementor-widget elementor-widget-text'><p>{LONG}</p><p>{LONG}</p></div>" * 4 + "<div class=cookie-notice>We use cookies.</div></body>": "\n".join([LONG] * 8),
    f"<body><main><h1>T</h1><div class=elementor-widget><p>{LONG}</p><p>{LONG}</p></div></main></body>": f"T\n{LONG}\n{LONG}",
    f"<body><div><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div><div id=comments>{f'<p>{LONG}</p>' * 20}</div></body>": f"T\n{LONG}\n{LONG}",
    # Article elements inside comments and teasers do not make these part of the article.
    f"<body><main><article><h1>T</h1><p>{LONG}</p></article><div id=comments>{COMMENT * 6}</div><aside>{COMMENT}</aside></main></body>": f"T\n{LONG}",
    f"<body><form><article><h1>T</h1><p>{LONG}</p></article><div class=related>{COMMENT}</div></form></body>": f"T\n{LONG}",
    f"<body><div><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div><div id=comments>{COMMENT * 6}</div></body>": f"T\n{LONG}\n{LONG}",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


def test_deep_and_long_pages():
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert main_text("<article>" + f"<p>{LONG}</p>" * 5000 + "</article>").count("\n") == 4999


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(i, None, html, "own") for i, html in enumerate(PAGES)], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(i, None, t, len(t)) for i, t in enumerate(PAGES.values())]


def made_up_pages() -> list[tuple]:
    big, other = "é" * 600, "x" * 1000
    return [(1, "http://a/ b\r\nX: 1", big), (2, None, big), (9, "http://c", big), (3, "u", other), (4, "u", "y" * 999), (5, "u", "y" * 999), (6, None, None), (7, "", ""), (8, "u", "WARC/1.1\r\n\r\n" * 200)]


def test_archives_give_back_every_page(spark):
    rows = made_up_pages()
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        last = max(j for j, _, h in rows if (h or "").encode() == data)
        again = len(data) >= 1000 and i < last
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last if again else None))
    assert sorted((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found) == sorted(expected)


def test_every_record_belongs_to_one_range():
    """Records of random bytes, with stray magic numbers, junk between members and a cut end."""
    draw = random.Random(1)
    members = [warc.record(i, None, draw.randbytes(draw.randint(0, 400)) + warc.MAGIC * 5) for i in range(60)]
    data = b"".join(m + (warc.MAGIC + b"junk" if i % 7 == 0 else b"") for i, m in enumerate(members)) + warc.record(99, None, b"cut")[:-9]
    whole = [gzip.decompress(m) for m in members]
    for step in (1, 57, 1000, len(data) + 1):
        found = [m for at in range(0, len(data), step) for m in warc.Members(pa.BufferReader(data), at, at + step)]
        assert found == whole


def test_close_vectors_match_brute_force(spark):
    draw = random.Random(5)
    vector = lambda: [draw.gauss(0, 1) for _ in range(12)]
    near = lambda v, by: [x + draw.gauss(0, by) for x in v]
    centres = [vector() for _ in range(6)]
    rows = [(i, near(centres[i % 6], 0.25), i % 2) for i in range(300)] + [(300 + i, vector(), i % 2) for i in range(100)]
    rows += [(500 + i, centres[0], 0) for i in range(40)] + [(600, [0.0] * 12, 0), (601, None, 0), (602, centres[0], None), (603, [math.nan] * 12, 0), (604, [None, *centres[0][1:]], 0), (605, [math.inf] * 12, 0), (606, [1e-30, *[0.0] * 11], 1), (607, [5.0, *[0.0] * 11], 1), (608, centres[0][:5], 0), (609, [], 0)]
    usable = [(i, v, k) for i, v, k in rows if v and k is not None and None not in v and all(map(math.isfinite, v)) and any(v)]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    links = {i: set() for i, *_ in rows}
    for i, a, k in usable:
        for j, b, m in usable:
            if i < j and k == m and len(a) == len(b) and cosine(a, b) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    group = {i: i for i in links}
    for _ in range(20):
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in vectors.close_vectors(table).collect()}
    assert len(found) == len(rows)
    assert all(r["n_links"] <= len(links[i]) for i, r in found.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.95 * sum(map(len, links.values())) > 1000
    assert all(found[i]["component_id"] == i and found[i]["kept"] for i in (600, 601, 602, 603, 604, 605, 608, 609))
    assert found[606]["component_id"] == found[607]["component_id"] == 606
    assert sum(found[i]["component_id"] == group[i] for i in group) >= 0.95 * len(group)
    assert vectors.close_vectors(table.limit(0)).count() == 0

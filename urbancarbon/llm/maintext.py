"""Main text of web pages by composite text density (Sun, Song and Liao, 2011).

A node of the page is dense if it has many characters per tag and few of them in links.  The subtree whose children
have the greatest density together holds the article; the least density on the way from there up to the body is the
threshold for other parts to join it.  Parts that name themselves as menus, adverts, comments and the like are left
out before densities are computed, unless they turn out to be frames around the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']++)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>]++)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

#: Elements whose content is not markup: it ends at their own end tag only.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup",
    "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "select", "summary", "svg",
    "table", "tbody", "td", "template", "tfoot", "th", "thead", "tr", "ul",
}
#: A start tag of the first kind ends an open element of the second, up to the nearest element of the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}), "body": ({"head"}, {"html"}),
}
ARTICLES = ("article", "main")
NEVER_TEXT = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "search", "select", "svg", "template"}
#: Words in a class, id or role that mark a part as not belonging to the article.
OTHER_PARTS = set(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices overlay pager pagination popup promo promotion recommended related replies reply "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Those of them that mark what readers wrote.  It can be longer than the article.
REMARKS = {"comment", "comments", "discussion", "disqus", "replies", "reply", "respond"}
#: With fewer characters than this outside marked parts, a page has no paragraph there.
PARAGRAPH = 140
#: A part counts for so many times its text where a heading or an article element speaks for it.
TITLED = 4


class Node:
    __slots__ = ("name", "parent", "children", "parts", "chars", "link_chars", "tags", "link_tags", "marks", "holds_article", "density", "total")

    def __init__(self, name: str, parent: Node | None, marks: frozenset[str] = frozenset()):
        self.name, self.parent, self.marks = name, parent, marks
        self.children: list[Node] = []
        self.parts: list[str | Node] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.holds_article = name in ARTICLES
        self.density = self.total = 0.0


def _attributes(rest: str) -> dict[str, str]:
    """The attributes of a start tag; of a repeated one, the first counts."""
    found: dict[str, str] = {}
    for name, a, b, c in ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), a or b or c)
    return found


def _is_hidden(given: dict[str, str]) -> bool:
    return "hidden" in given or given.get("aria-hidden", "").strip().lower() == "true" or bool(NOT_SHOWN.search(given.get("style", "")))


def _marks(name: str, rest: str, node: Node) -> frozenset[str]:
    """What marks a part as not belonging to the article: its element, being hidden, or labels up to the telling word."""
    if name in ("html", "body"):
        return frozenset()
    given = _attributes(rest)
    marks = {f"<{name}>"} if name in NEVER_TEXT else set()
    if _is_hidden(given):
        marks.add("<hidden>")
    in_article = False
    while node is not None and not in_article:
        in_article, node = node.name in ARTICLES, node.parent
    if name == "header":
        return frozenset(marks if in_article else marks | {"<header>"})
    if name in ARTICLES:
        return frozenset(marks)
    for key in ("class", "id", "role"):
        for label in given.get(key, "").split():
            parts = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower())
            if parts[0] not in ("has", "with", "no", "without"):  # these tell of parts inside or missing
                marks.update("-".join(parts[: i + 1]) for i, p in enumerate(parts) if p in OTHER_PARTS or p == "header" and not in_article)
    return frozenset(marks)


def _subtree(node: Node) -> list[Node]:
    out = [node]
    for inner in out:
        out.extend(inner.children)
    return out


def _frames(held: Counter, articles: Counter, titles: set[frozenset[str]]) -> set[str]:
    """The marks of parts that are frames around the article, whatever they are called.

    ``held`` has the characters outside links by all marks around them, and ``titles`` the marks around first headings
    and article elements.  ``articles`` has the marks inside article elements, with the characters below the heading.
    A part is a frame if it holds more text than all that is in no marked part.  Hidden parts, menus and the like are so
    only if they hold an article element, and these and readers' remarks only on a page without an article or a
    paragraph elsewhere.
    """
    frames: set[str] = set()
    while True:
        rest = sum(size for marks, size in held.items() if marks <= frames)
        needed = rest * (TITLED if any(marks <= frames for marks in titles) else 1)
        lone = not any(marks <= frames for marks in articles)
        written = rest >= PARAGRAPH or any(size for marks, size in articles.items() if marks <= frames)
        found = []
        for marks, size in held.items():
            new = marks - frames
            never = any(m[0] == "<" and m != "<form>" for m in new)
            doubtful = never or any(m.rpartition("-")[2] in REMARKS for m in new)
            titled = lone and marks in articles
            weight = size * (TITLED if titled else 1)
            if new and weight > needed and (titled or not never) and not (doubtful and written):
                found.append((not doubtful, weight, marks))
        if not found:
            return frames
        frames |= max(found, key=lambda f: f[:2])[2]


def _leave_out_others(top: Node) -> None:
    """Take marked parts out of the tree, except frames, and add up characters and tags of the others."""
    nodes = _subtree(top)
    around: dict[int, frozenset[str]] = {id(top): top.marks}
    inside: dict[int, str] = {id(top): ""}
    held, articles, titles = Counter(), Counter(), set()
    for node in nodes:
        if node is not top:
            outer = around[id(node.parent)]
            around[id(node)] = outer | node.marks if node.marks else outer
            inside[id(node)] = node.name if node.name in ARTICLES else inside[id(node.parent)]
        marks = around[id(node)]
        held[marks] += node.chars - node.link_chars
        if inside[id(node)]:
            articles[marks] += node.chars - node.link_chars if inside[id(node)] == "article" and node.name != "h1" else 0
        if node.name == "h1" or node.name in ARTICLES:
            titles.add(marks)
    frames = _frames(held, articles, titles) if len(held) > 1 else set()
    for node in reversed(nodes):
        gone = {id(n) for n in node.children if not n.marks <= frames}
        if gone:
            node.children = [n for n in node.children if id(n) not in gone]
            node.parts = ["\n" if id(p) in gone else p for p in node.parts]
        for inner in node.children:
            node.chars += inner.chars
            node.link_chars += inner.link_chars
            node.tags += inner.tags + 1
            node.link_tags += inner.link_tags
            node.holds_article |= inner.holds_article


def parse(page: str) -> Node:
    """The block elements of a page as a tree, without parts that do not belong to the article.

    Inline elements count as tags of the block around them.
    """
    top = node = Node("#page", None)
    at, link = 0, False

    def add(text: str) -> None:
        text = html.unescape(text)
        size = len(text.strip())
        node.parts.append(text)
        node.chars += size
        node.link_chars += size if link else 0

    while found := MARKUP.search(page, at):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        if not found["name"]:
            continue
        name, ends = found["name"].lower(), bool(found["end"])
        if name in RAW and not ends:
            end = re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            continue
        if name == "a":
            link = not ends
            node.tags += not ends
            node.link_tags += not ends
        elif name not in BLOCKS:
            node.tags += not ends
            if name == "br":
                node.parts.append(" ")
        elif ends:
            open_ = node
            while open_ is not top and open_.name != name:
                open_ = open_.parent
            if open_ is not top:
                node, link = open_.parent, False
        else:
            closes, until = IMPLIED_ENDS.get(name, ({"p"}, {"td", "th", "button"}))
            open_ = node
            while open_ is not top and open_.name not in closes and open_.name not in until:
                open_ = open_.parent
            if open_.name in closes:
                node = open_.parent
            link = False
            if name in VOID:
                node.parts.append("\n")
                continue
            inner = Node(name, node, _marks(name, found["rest"], node))
            node.children.append(inner)
            node.parts.append(inner)
            node = inner
    if at < len(page):
        add(page[at:])
    _leave_out_others(top)
    return top


def _measure(top: Node) -> list[Node]:
    """Composite text density of every node, and the sum over its children."""
    nodes = _subtree(top)
    link_share = top.link_chars / max(top.chars, 1)
    for node in reversed(nodes):
        chars, tags = node.chars, max(node.tags, 1)
        if chars:
            others = max(chars - node.link_chars, 1)
            # The base is at least 2; without any link on the page it would be 1, which has no logarithm.
            base = max(log(chars / others * node.link_chars + link_share * chars + e), 2.0)
            node.density = chars / tags * max(log(chars * tags / (max(node.link_chars, 1) * max(node.link_tags, 1)), base), 0.0)
        node.total = sum(inner.density for inner in node.children)
    return nodes


def _densest(node: Node) -> Node:
    """The subtree whose children have the greatest density together, or the article that has most of its text."""
    inner = _subtree(node)
    best = max(inner, key=lambda n: n.total)
    if best.holds_article and best.name not in ARTICLES:
        # An article of one paragraph has no greater sum than the paragraph, so any box beside it would tip the scale.
        article = max((n for n in _subtree(best) if n.name in ARTICLES), key=lambda n: n.chars - n.link_chars)
        if 2 * (article.chars - article.link_chars) > best.chars - best.link_chars:
            return article
    return best


def _chosen(top: Node) -> set[int]:
    """The nodes, by ``id``, whose whole text belongs to the article."""
    nodes = _measure(top)
    if not any(n.total for n in nodes):
        return {id(top)}
    best = _densest(top)
    threshold, node = best.density, best
    while node is not None:
        threshold, node = min(threshold, node.density), node.parent if node.name != "body" else None
    chosen = {id(best)}
    waiting = [n for n in nodes if n.name == "body"] or [top]
    for node in waiting:
        if node.density >= threshold:
            chosen.add(id(_densest(node) if node.total else node))
            waiting.extend(node.children)
    # Titles and short paragraphs beside the dense part belong to it: go up to the first article, or without one as far
    # as text prevails.  Parts outside it have to reach the threshold.
    around = best
    while around is not None and around.name not in ARTICLES:
        around = around.parent
    node = best
    if around is not None:
        chosen.add(id(around))
    elif not best.holds_article:
        while (parent := node.parent) is not None and parent.name not in ("body", "html", "#page") and not parent.holds_article:
            if parent.link_chars - node.link_chars > 0.3 * (parent.chars - node.chars):
                break
            chosen.add(id(parent))
            node = parent
    return chosen | {id(n) for n in nodes if n.name == "h1"}


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, white space inside a block as one space."""
    if not page:
        return ""
    top = parse(page)
    chosen = _chosen(top)
    lines: list[list[str]] = [[]]
    waiting: list[tuple[str | Node | None, bool]] = [(top, False)]
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, Node):
            inside = inside or id(part) in chosen
            lines.append([])
            waiting.append((None, inside))
            waiting.extend((p, inside) for p in reversed(part.parts))
        elif part is None or part == "\n":
            lines.append([])
        elif inside:
            lines[-1].append(part)
    return "\n".join(line for parts in lines if (line := " ".join("".join(parts).split())))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page, ``page_id``, ``url``, its main ``text`` and the text's length; a null page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")

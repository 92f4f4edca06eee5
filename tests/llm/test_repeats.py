"""Repeated passages, repeated byte strings and near copies against brute force over small made-up corpora."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from urbancarbon.llm import bytespans, passages, simhash, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string, kept string"


def corpus() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, shared passages, repetition inside a text, odd white space, and rows without words."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, line = text(60), text(12)
    rows = [(i, text(draw.randint(1, 150))) for i in range(40)]
    rows += [(100 + i, f"{text(20)}\n{shared}\t {text(draw.randint(0, 30))}") for i in range(8)]
    rows += [(200 + i, f"{text(40)} {line} {text(40)}") for i in range(8)]
    rows += [(300, "ha " * 200), (301, shared), (302, shared), (303, "x" * 700), (304, f"{text(50)} {shared} {shared}")]
    rows += [(400, None), (401, ""), (402, " \n\t"), (403, "one two"), (404, "One TWO"), (None, f"{shared} end"), (7, rows[8][1])]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "en", "a", 1, "own", "own") for i, t in corpus()], SCHEMA).repartition(3).cache()


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(units: list[list | bytes], length: int) -> list[list[bool]]:
    """Which units lie in a window that starts more than once."""
    seen = Counter(tuple(u[i : i + length]) for u in units for i in range(len(u) - length + 1))
    out = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - length + 1):
            if seen[tuple(u[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out.append(gone)
    return out


def by_value(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def test_passages_match_brute_force(documents):
    words = [tokens(t) for _, t in corpus()]
    expected = [
        (i, len(w), sum(gone), hashlib.sha256(" ".join(a for a, g in zip(w, gone) if not g).encode()).hexdigest())
        for (i, _), w, gone in zip(corpus(), words, covered(words, 35))
    ]
    assert sum(row[2] for row in expected) > 500
    assert by_value(passages.passage_digests(documents).collect()) == by_value(expected)


def test_texts_lose_repeated_passages_and_keep_their_columns(documents):
    cut = passages.without_passages(documents)
    assert cut.schema == documents.schema
    words = [tokens(t) for _, t in corpus()]
    expected = [(i, [a for a, g in zip(w, gone) if not g]) for (i, _), w, gone in zip(corpus(), words, covered(words, 35))]
    rows = cut.collect()
    assert by_value((row["doc_id"], tokens(row["text"])) for row in rows) == by_value(expected)
    assert {row["_text"] for row in rows} == {"own"}
    untouched = {i: t for (i, t), gone in zip(corpus(), covered(words, 35)) if not any(gone)}
    assert all(row["text"] == untouched[row["doc_id"]] for row in rows if row["doc_id"] in untouched and row["doc_id"] != 7)


@pytest.mark.parametrize("hot_anchor", [2, 2000])
def test_byte_strings_match_brute_force(documents, hot_anchor):
    raw = [(t or "").encode() for _, t in corpus()]
    expected = []
    for (i, _), data, gone in zip(corpus(), raw, covered(raw, 200)):
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.append((i, len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    assert by_value(bytespans.string_digests(documents, hot_anchor=hot_anchor).collect()) == by_value(expected)


def test_suffix_arrays_and_common_prefixes():
    draw = random.Random(2)
    strings = [bytes(draw.choice(b"ab\0") for _ in range(draw.randint(1, 40))) for _ in range(60)] * 2
    data, offsets = np.frombuffer(b"".join(strings), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in strings])])
    order = suffixes.suffix_array(data, offsets)
    piece = np.searchsorted(offsets, order, "right") - 1
    ranked = [(tuple(data[a : offsets[p + 1]] + 1) + (-int(p),)) for a, p in zip(order, piece)]
    assert ranked == sorted(ranked)
    shared = suffixes.common_prefixes(data, offsets, order)
    for one, two, at in zip(ranked, ranked[1:], order[1:]):
        assert shared[at] == next(k for k, (x, y) in enumerate(zip(one, two)) if x != y)


def test_near_copies_match_brute_force(documents):
    def fingerprint(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = tokens(w)
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(t)) for i, t in corpus()]
    group = {f: f for _, f in prints}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    least = {}
    for i, f in prints:
        if i is not None:
            least[group[f]] = min(i, least.get(group[f], i))
    expected = [(i, f"{f:016x}", None if i is None else least[group[f]]) for i, f in prints]
    groups = simhash.simhash_groups(documents)
    assert by_value(groups.collect()) == by_value(expected)
    kept = simhash.keep_one_of_each(documents)
    assert kept.schema == documents.schema
    assert sorted(row["doc_id"] for row in kept.where("doc_id is not null").collect()) == sorted(least.values())


def test_rows_with_one_id_stay_unless_their_text_is_a_near_copy(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(5, a, 1), (5, b, 1), (7, a, 1), (9, b, 1), (5, a, 2), (3, c, 1), (8, c, 1), (8, d, 1), (None, a, 1)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(4))
    assert by_value((r["doc_id"], r["text"]) for r in kept.collect()) == by_value([(5, a), (5, b), (3, c), (8, d), (None, a)])


def test_links_are_found_at_every_distance(spark):
    """Pairs of random fingerprints with 0 to 5 flipped bits: linked up to 3, none lost and none added."""
    draw = random.Random(9)
    rows, linked = [], set()
    for k in range(600):
        base, bits = draw.getrandbits(64), draw.sample(range(64), k % 6)
        rows += [(2 * k, base), (2 * k + 1, base ^ sum(1 << b for b in bits))]
        if 0 < len(bits) <= 3:
            linked.add(frozenset((2 * k, 2 * k + 1)))
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in rows]
    found = simhash.fingerprint_links(spark.createDataFrame(signed, "node long, fingerprint long"), 3).collect()
    assert {frozenset(row) for row in found} == linked


def test_empty_corpus(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (passages.passage_digests(none), passages.without_passages(none), bytespans.string_digests(none), simhash.simhash_groups(none)):
        assert result.count() == 0

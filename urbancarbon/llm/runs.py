"""Periodic stretches of texts: a phrase repeated again and again, whatever its length.

A run is a longest possible stretch of words in which words ``period`` apart are equal, with the least such period, that
holds at least four periods and six words.  All runs of a text are found, from a single word repeated to a chapter repeated.

The method is internal pattern matching (Kociumaka, Radoszewski, Rytter and Walen).  A text is cut into blocks of 2, 4, 8 and
more words.  Any run wholly contains a block of up to two of its periods, and the nearest other occurrence of this block
lies exactly one period away.  A suffix array lists the occurrences of every block side by side, and a wavelet matrix over
it answers which of them lies next before or behind the block.  Each answer proposes a period, which is then followed word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.terms import pieces

#: Words that a task looks at together; a longer text is looked at whole.
BLOCK_WORDS = 1 << 18
#: Pairs of words that are compared at once.
COMPARED = 1 << 20
PERIODS, LEAST_WORDS = 4, 6
WHITE_SPACE = bytes(0x20 if b in b"\t\n\v\f\r" else b for b in range(256))


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and for each the power of two of words at which it was told from the one before it.

    Suffixes are sorted by two words first; tied ones by the rank of what follows, which doubles the length each time.
    """
    n = len(symbols)
    place = np.arange(n)
    key = symbols.astype(np.int64) + 1 << 32
    key[:-1] |= symbols[1:].astype(np.int64) + 1
    order = np.argsort(key, kind="stable")
    key, moved, known = key[order], place, 2
    rank, told = np.zeros(n, np.int64), np.zeros(n, np.int64)
    while True:
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        told[moved[fresh & (told[moved] == 0)]] = known
        rank[order[moved]] = np.maximum.accumulate(np.where(fresh, moved, 0))
        tied = ~(fresh & np.concatenate([fresh[1:], [True]]))
        moved = moved[tied]
        if not len(moved):
            return order, told
        at = order[moved]
        follows = np.where(at + known < n, rank[np.minimum(at + known, n - 1)] + 1, 0)
        key = rank[at] << 32 | follows
        sort = np.argsort(key, kind="stable")
        key, order[moved] = key[sort], at[sort]
        known *= 2


class WaveletMatrix:
    """Numbers below ``2 ** bits`` in a row, by their bits from the highest: finds the k-th smallest of any stretch."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for bit in reversed(range(max(1, int(limit).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each stretch are less than its bound."""
        count = np.zeros(len(first), np.int64)
        for bit, zeros in self.levels:
            low, high = zeros[first], zeros[last]
            up = (bound >> bit & 1).astype(bool)
            count += np.where(up, high - low, 0)
            first, last = np.where(up, zeros[-1] + first - low, low), np.where(up, zeros[-1] + last - high, high)
        return count

    def smallest(self, first: np.ndarray, last: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` smaller ones in each stretch."""
        value = np.zeros(len(first), np.int64)
        for bit, zeros in self.levels:
            low, high = zeros[first], zeros[last]
            up = k >= high - low
            k = np.where(up, k - (high - low), k)
            value += up.astype(np.int64) << bit
            first, last = np.where(up, zeros[-1] + first - low, low), np.where(up, zeros[-1] + last - high, high)
        return value


def block_neighbours(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks that occur again within their own length: their starts, their lengths, and how far off the nearest lies.

    A distance is positive where the occurrence follows the block, and below half the length none is told of, since shorter
    blocks find it.
    """
    n = len(symbols)
    order, told = suffix_order(symbols)
    begins = np.append(told <= 2, True)
    shared = ~(begins[:-1] & begins[1:])  # most places begin two words that come once, and play no further part
    order, told = order[shared], told[shared]
    rank = np.full(n, -1)
    rank[order] = np.arange(len(order))
    asked, length = [], 2
    while length <= n:
        begins = told <= length  # suffixes told apart within this length do not share their first block
        if begins.all():
            break
        edges, group = np.append(np.flatnonzero(begins), len(order)), np.cumsum(begins) - 1
        start = np.arange(0, n - length + 1, length)
        start = start[rank[start] >= 0]
        own = group[rank[start]]
        first, last = edges[own], edges[own + 1]
        again = last - first > 1
        asked.append(np.stack([start[again], np.full(again.sum(), length), first[again], last[again]]))
        length *= 2
    start, size, first, last = np.concatenate(asked, axis=1) if asked else np.zeros((4, 0), np.int64)
    if not len(start):
        return start, size, start
    places = WaveletMatrix(order, n)
    before = places.below(first, last, start)
    found = []
    for k, there in ((before + 1, before + 1 < last - first), (before - 1, before > 0)):
        off = places.smallest(first[there], last[there], k[there]) - start[there]
        near = (np.abs(off) < size[there]) & (2 * np.abs(off) >= size[there])
        found.append((start[there][near], size[there][near], off[near]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def follow(symbols: np.ndarray, start: np.ndarray, size: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words on from ``start``, ``size`` at most, equal the words one period later; ``step`` -1 goes backwards."""
    done, open_ = np.zeros(len(start), np.int64), np.arange(len(start))
    while len(open_):
        # Words are compared in growing stretches, so a stretch that ends soon costs little.
        width = max(4, min(2 * int(done[open_].max()), COMPARED // len(open_)))
        on = done[open_, None] + np.arange(width)
        at = start[open_, None] + step * on
        later = at + period[open_, None]
        inside = (at >= 0) & (later < len(symbols)) & (on < size[open_, None])
        differs = ~(inside & (symbols[np.where(inside, at, 0)] == symbols[np.where(inside, later, 0)]))
        equal = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        done[open_] += equal
        open_ = open_[equal == width]
    return done


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, period), by start and then period."""
    start, size, off = block_neighbours(symbols)
    period = np.abs(off)
    # Words from here to the end of the block equal those one period later.
    start = np.minimum(start, start + off)
    end = start + size + follow(symbols, start + size, size, period, 1)
    start = start - follow(symbols, start - 1, size, period, -1)
    sort = np.lexsort((start, period))
    start, end, period = start[sort], end[sort], period[sort]
    # Neighbouring blocks of a run tell of stretches that overlap or meet.
    apart = period * (len(symbols) + 1)
    reach = np.maximum.accumulate(end + apart) - apart
    fresh = np.ones(len(start), bool)
    fresh[1:] = (period[1:] != period[:-1]) | (start[1:] > reach[:-1])
    first = np.flatnonzero(fresh)
    if not len(first):
        return np.zeros((0, 3), np.int64)
    start, period, end = start[first], period[first], np.maximum.reduceat(end, first)
    length = end - start + period
    long = length >= np.maximum(LEAST_WORDS, PERIODS * period)
    return np.stack([start, length, period], axis=1)[long][np.lexsort((period[long], start[long]))]


class _Texts:
    """Consecutive texts as numbered words; no two texts share a number, so nothing is found across them."""

    def __init__(self):
        self.ids, self.symbols, self.words, self.ends = [], [], [], [0]

    def add(self, doc_id: object, text: bytes) -> None:
        numbers: dict[bytes, int] = defaultdict(count(len(self.words)).__next__)
        parts = [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in map(bytes.split, pieces(text, WHITE_SPACE))]
        self.ids.append(doc_id)
        self.symbols.extend(parts)
        self.words.extend(numbers)
        self.ends.append(self.ends[-1] + sum(map(len, parts)))

    def rows(self, kinds: list[pa.DataType]) -> list[pa.Array]:
        symbols, ends = np.concatenate(self.symbols or [np.zeros(0, np.int32)]), np.array(self.ends)
        found = find_runs(symbols)
        change = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        texts = [b" ".join(map(self.words.__getitem__, symbols[a:b][kept[a:b]].tolist())) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        of = np.searchsorted(ends, found[:, 0], "right") - 1
        found[:, 0] -= ends[of]
        where = np.searchsorted(of, np.arange(len(self.ids) + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(column) for column in found.T], ["start", "length", "period"])
        return [pa.array(self.ids, kinds[0]), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(where), runs), pa.array(texts, pa.binary()).cast(pa.string())]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: n_words, all ``runs`` (start, length and period in words), and the text ``collapsed``.

    The collapsed text keeps the first period of every run; its words are joined by one space.  Runs may overlap, and a word
    is left out if any of them repeats it.  Null and empty texts have no words and no runs.  Repeated rows each give a row.
    Columns other than doc_id and text play no part.  Long texts are looked at whole, in memory that grows with them.
    """
    names = ["doc_id", "n_words", "runs", "collapsed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _Texts()
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                texts.add(doc_id.as_py(), text.as_py())
                if texts.ends[-1] >= BLOCK_WORDS:
                    yield pa.RecordBatch.from_arrays(texts.rows(batch.schema.types), names)
                    texts = _Texts()
            if texts.ids:
                yield pa.RecordBatch.from_arrays(texts.rows(batch.schema.types), names)

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest (the first of equal ones), and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("less"))))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    period = -F.col("top.less")
    return found.select("doc_id", "n_runs", (-F.col("top.back")).alias("start"), F.col("top.length").alias("length"), period.alias("period"),
                        F.expr("1000 * top.length div -top.less").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

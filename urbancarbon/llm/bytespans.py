"""Removing byte strings that occur more than once in a corpus, by suffix arrays.

Pieces of text that may repeat a string are dealt into shards by a short string that they contain, so that equal
strings meet in one shard.  Each shard sorts its suffixes; a string is repeated if a neighbour shares it as a prefix.
Pieces around a very frequent short string are spread over several shards, and those merge what each has found by
binary search over sorted hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.anchors import (
    NO_ID, NOT_A_WINDOW, candidate_texts, distinct_texts, known_id, sample, shared_anchors, text_key, valid_starts,
)
from urbancarbon.llm.blocks import arrow_lists, hash_spans, mix, text_blocks
from urbancarbon.llm.suffixes import common_prefixes, suffix_array
from urbancarbon.llm.workspace import Workspace

LENGTH = 200
ANCHOR_BYTES = 50
SHARD_BYTES = 1 << 20
#: An anchor with more occurrences is spread over shards with about this many each.
HOT_ANCHOR = 2_000

SPANS = "no long, start int, stop int, window long, alone boolean"


def _short_windows(data: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(data) - ANCHOR_BYTES + 1))
    return hash_spans(data, at, at + ANCHOR_BYTES)


def _scan(documents: DataFrame, length: int) -> DataFrame:
    """Per document, its text key, number of bytes, digest, and the hashes of its sampled short strings."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                hashes = _short_windows(block.data)
                at = sample(hashes, block.offsets, ANCHOR_BYTES, length)
                ends = block.offsets.tolist()
                digests = [hashlib.sha256(block.data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
                anchors = arrow_lists(hashes[at].view(np.int64), np.diff(np.searchsorted(at, block.offsets)), pa.int64())
                rows = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(np.diff(block.offsets)), pa.array(digests, pa.string()), anchors], names)

    names = ["doc_id", "key_a", "key_b", "n_bytes", "digest", "anchors"]
    schema = "doc_id long, key_a long, key_b long, n_bytes long, digest string, anchors array<long>"
    return documents.select(known_id(), *text_key(), "text").mapInArrow(scan, schema)


def _owners(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbouring hashes, the place of the least; the first of equal ones."""
    place, size = np.arange(len(hashes)), 1
    while size < width:
        step = min(size, width - size)
        later = hashes[step:] < hashes[:-step]
        hashes, place = np.where(later, hashes[step:], hashes[:-step]), np.where(later, place[step:], place[:-step])
        size += step
    return place


def _pieces(texts: DataFrame, length: int, shards: int, hot_anchor: int) -> DataFrame:
    """Pieces of text for the shards: all strings whose least short string is the same shared anchor, as one piece.

    A piece that a text repeats exactly is sent once.  Its bytes are repeated for certain, and are told at once by rows
    without a shard.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), SHARD_BYTES):
                rows, offsets, n = batch.slice(block.first, block.last - block.first), block.offsets, len(block.data)
                width = length - ANCHOR_BYTES + 1
                short = _short_windows(block.data)
                hashes = np.full(n + width, NOT_A_WINDOW)
                hashes[: len(short)] = short
                owner = _owners(hashes, width)[:n]
                row = np.repeat(np.arange(len(rows)), np.diff(offsets))
                valid = valid_starts(offsets, n, length)
                new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (row[1:] != row[:-1]) | (valid[1:] != valid[:-1])]) if n else np.zeros(0, bool)
                start = np.flatnonzero(new)
                stop = np.append(start[1:], n)
                start, stop = start[valid[start]], stop[valid[start]] + length - 1
                anchor, row = hashes[owner[start]], row[start]

                shared = rows.column("anchors")
                salt = lambda r: r.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                wanted = shared.flatten().field("anchor").to_numpy().view(np.uint64) + salt(np.repeat(np.arange(len(rows)), shared.value_lengths().to_numpy()))
                often = shared.flatten().field("n").to_numpy()
                order = np.argsort(wanted)
                found = np.searchsorted(wanted[order], anchor + salt(row))
                found = order[np.minimum(found, len(order) - 1)]
                keep = wanted[found] == anchor + salt(row)
                start, stop, anchor, row, often = start[keep], stop[keep], anchor[keep], row[keep], often[found[keep]]

                _, once, which, count = np.unique(mix(hash_spans(block.data, start, stop) + salt(row)), return_index=True, return_inverse=True, return_counts=True)
                sure = np.flatnonzero(count[which] > 1)
                spread = -(-often // hot_anchor)
                no = rows.column("no").to_numpy()[row]
                part = (mix(no.view(np.uint64)) % spread.astype(np.uint64)) * (spread > 1)
                shard = (mix(anchor + part) % np.uint64(shards)).astype(np.int32)
                raw, at = block.data.tobytes(), start - offsets[row]
                took = np.concatenate([once, sure])
                told = np.arange(len(took)) >= len(once)
                strings = [raw[a:b] for a, b in zip(start[once].tolist(), stop[once].tolist())] + [None] * len(sure)
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard[took], mask=told), pa.array(no[took]), pa.array(at[took].astype(np.int32)), pa.array((at + stop - start)[took].astype(np.int32)),
                    rows.column("copied").take(pa.array(row[took])), pa.array(spread[took] > 1), pa.array(strings, pa.binary()),
                ], ["shard", "no", "start", "stop", "copied", "spread", "piece"])

    return texts.select("no", "copied", "anchors", "text").mapInArrow(cut, "shard int, no long, start int, stop int, copied boolean, spread boolean, piece binary")


def _search_shard(length: int):
    """What one shard finds: repeated spans, and for spread pieces the distinct strings that other shards may hold."""

    def search(shard: pa.Table) -> pa.Table:
        pieces = shard["piece"].combine_chunks()
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(shard["stop"].to_numpy() - shard["start"].to_numpy())])
        order = suffix_array(data, offsets)
        shared = common_prefixes(data, offsets, order)
        repeated = shared >= length
        first = ~repeated
        same = np.flatnonzero(repeated[order])
        repeated[order[same - 1]] = True
        piece = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        valid = np.arange(len(data)) + length <= offsets[1:][piece]
        no, move, copied, spread = shard["no"].to_numpy(), shard["start"].to_numpy() - offsets[:-1], shard["copied"].to_numpy(), shard["spread"].to_numpy()

        hit = repeated & valid & ~copied[piece]
        begin = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1] & (piece[1:] == piece[:-1])]))
        end = np.flatnonzero(hit & ~np.concatenate([hit[1:] & (piece[1:] == piece[:-1]), [False]])) + length
        offer = np.flatnonzero(first & valid & spread[piece])
        hashes = hash_spans(data, offer, offer + length)
        at = np.concatenate([begin, offer])
        none = np.arange(len(at)) < len(begin)
        return pa.table({
            "no": no[piece[at]], "start": (at + move[piece[at]]).astype(np.int32), "stop": (np.concatenate([end, offer + length]) + move[piece[at]]).astype(np.int32),
            "window": pa.array(np.concatenate([np.zeros(len(begin), np.int64), hashes.view(np.int64)]), mask=none),
            "alone": np.concatenate([np.ones(len(begin), bool), ~repeated[offer] & ~copied[piece[offer]]]),
        })

    return search


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings sorted by hash, those that another shard holds too and whose own shard holds them once."""
    held: pa.RecordBatch | None = None

    def matched(rows: pa.RecordBatch) -> pa.RecordBatch:
        hashes = rows.column("window").to_numpy()
        several = np.searchsorted(hashes, hashes, "right") - np.searchsorted(hashes, hashes, "left") > 1
        return rows.filter(pa.array(several & rows.column("alone").to_numpy(zero_copy_only=False)))

    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        hashes = rows.column("window").to_numpy()
        cut = int(np.searchsorted(hashes, hashes[-1], "left"))  # the last hash may go on in the next batch
        yield matched(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None:
        yield matched(held)


def repeated_strings(documents: DataFrame, work: Workspace, length: int = LENGTH, hot_anchor: int = HOT_ANCHOR) -> tuple[DataFrame, DataFrame]:
    """What ``_scan`` finds per document with ``copied``, and the texts with the ``spans`` of bytes that are repeated."""
    scanned = work.save(_scan(documents, length))
    texts = work.save(distinct_texts(scanned))
    shared = candidate_texts(documents, shared_anchors(scanned, texts, work), work)
    anchors = shared.agg(F.sum(F.size("anchors"))).first()[0] or 0
    pieces = work.save(_pieces(shared, length, anchors * (length + length // 2) // SHARD_BYTES + 1, hot_anchor))
    found = work.save(pieces.where("shard is not null").groupBy("shard").applyInArrow(_search_shard(length), SPANS))
    merged = found.where("window is not null").repartitionByRange("window").sortWithinPartitions("window").mapInArrow(_merge, SPANS)
    spans = (
        found.where("window is null").select("no", "start", "stop").union(merged.select("no", "start", "stop"))
        .union(pieces.where("shard is null and not copied").select("no", "start", "stop"))
    )
    told = scanned.drop("anchors").join(texts.drop("doc_id"), ["key_a", "key_b"])
    by_text = spans.groupBy("no").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return told, shared.where("not copied").select("no", "doc_id", "key_a", "text").join(by_text, "no")


def string_digests(documents: DataFrame, length: int = LENGTH, hot_anchor: int = HOT_ANCHOR) -> DataFrame:
    """Per document, its bytes, how many of them lie in repeated strings and in how many runs, and the SHA-256 of the rest.

    A string is ``length`` bytes of one document's UTF-8 text; it is repeated if it also starts anywhere else, in the
    same document or another.  Null and empty texts have no bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone, runs, digests = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, spans.values.field("start").to_numpy(), 1)
                np.add.at(change, spans.values.field("stop").to_numpy(), -1)
                removed = np.cumsum(change[:-1]) > 0
                gone.append(int(removed.sum()))
                runs.append(int((removed & ~np.concatenate([[False], removed[:-1]])).sum()))
                digests.append(hashlib.sha256(data[~removed]).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key_a"), pa.array(gone, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "key_a", "gone", "runs", "kept"])

    work = Workspace(documents.sparkSession, "strings")
    told, found = repeated_strings(documents, work, length, hot_anchor)
    changed = found.select("doc_id", "key_a", "text", "spans").mapInArrow(cut, "doc_id long, key_a long, gone long, runs long, kept string")
    whole, none = F.col("copied") & (F.col("n_bytes") >= length), F.lit(0).cast("long")
    return work.result(told.join(changed, ["doc_id", "key_a"], "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("gone", none)).alias("n_removed"),
        F.when(whole, F.lit(1).cast("long")).otherwise(F.coalesce("runs", none)).alias("n_spans"),
        F.when(whole, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"),
    ))

"""Removing passages that occur more than once in a corpus, by word windows found level by level."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.anchors import (
    NO_ID, candidate_texts, distinct_texts, known_id, sample, shared_anchors, text_key, valid_starts,
)
from urbancarbon.llm.blocks import arrow_lists, hash_spans, mix, text_blocks, window_hashes, words
from urbancarbon.llm.workspace import Workspace

WINDOW_WORDS = 35


def _digest(tokens: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(tokens)).hexdigest()


def _scan(documents: DataFrame, window: int, short: int) -> DataFrame:
    """Per document, its text key, number of words, digest, and the hashes of its sampled short windows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                starts, ends, first = words(block)
                hashes = mix(window_hashes(hash_spans(block.data, starts, ends), short))
                at = sample(hashes, first, short, window)
                raw = block.data.tobytes()
                digests = [_digest(raw[a:b].split()) for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())]
                anchors = arrow_lists(hashes[at].view(np.int64), np.diff(np.searchsorted(at, first)), pa.int64())
                rows = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(np.diff(first)), pa.array(digests), anchors], names)

    names = ["doc_id", "key_a", "key_b", "n_words", "digest", "anchors"]
    schema = "doc_id long, key_a long, key_b long, n_words long, digest string, anchors array<long>"
    return documents.select(known_id(), *text_key(), "text").mapInArrow(scan, schema)


def _extend(texts: DataFrame, window: int, short: int) -> DataFrame:
    """The full windows around the shared short ones: ``no`` of the text, ``start`` in words, ``window`` hash.

    A text sends equal windows once, with the weight 2; their starts are repeated for certain and come in rows without
    a hash.  So a text that says one thing over and over adds one row to what others share.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = batch.slice(block.first, block.last - block.first)
                starts, ends, first = words(block)
                hashes = hash_spans(block.data, starts, ends)
                row = np.repeat(np.arange(len(rows), dtype=np.uint64), np.diff(first))
                shorter = mix(window_hashes(hashes, short))
                anchors = rows.column("anchors")
                owner = np.repeat(np.arange(len(rows), dtype=np.uint64), anchors.value_lengths().to_numpy())
                wanted = mix(anchors.flatten().to_numpy(zero_copy_only=False).view(np.uint64)) + owner
                hit = np.isin(mix(shorter) + row[: len(shorter)], wanted)
                # A full window counts if it contains a shared short one.
                reach = window - short + 1
                seen = np.zeros(len(starts) + reach, np.int64)
                np.cumsum(hit, out=seen[1 : len(hit) + 1])
                seen[len(hit) + 1 :] = seen[len(hit)]
                near = seen[reach:] > seen[: len(starts)]
                at = np.flatnonzero(near & valid_starts(first, len(starts), window))
                full = mix(window_hashes(hashes, window))[at]
                _, once, which, count = np.unique(mix(full) + row[at], return_index=True, return_inverse=True, return_counts=True)
                copied = rows.column("copied").to_numpy(zero_copy_only=False)[row[at].astype(np.int64)]
                sure = np.flatnonzero((count[which] > 1) & ~copied)
                took = np.concatenate([once, sure])
                owner = row[at[took]].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows.column("no").to_numpy()[owner]), pa.array((at[took] - first[owner]).astype(np.int32)),
                    pa.array(full[took].view(np.int64), mask=np.arange(len(took)) >= len(once)),
                    pa.array(np.where(copied[took] | (count[which[took]] > 1), 2, 1).astype(np.int32)),
                ], ["no", "start", "window", "weight"])

    return texts.select("no", "copied", F.col("anchors.anchor").alias("anchors"), "text").mapInArrow(extend, "no long, start int, window long, weight int")


def repeated_windows(documents: DataFrame, work: Workspace, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """What ``_scan`` finds per document with ``copied``, and the texts with the ``starts`` of their repeated windows.

    Level by level: windows of half the length are looked up first, and only where one of them is repeated are
    windows of the whole length made and counted.  A text that has exact copies is repeated throughout; it serves the
    others as evidence but gets no starts.
    """
    short = (window + 1) // 2
    scanned = work.save(_scan(documents, window, short))
    texts = work.save(distinct_texts(scanned))
    shared = candidate_texts(documents, shared_anchors(scanned, texts, work), work)
    windows = work.save(_extend(shared, window, short))
    again = work.save(windows.where("window is not null").groupBy("window").agg(F.sum("weight").alias("n")).where("n > 1").select("window"))
    repeated = windows.where("weight = 1").join(again, "window").select("no", "start").union(windows.where("window is null").select("no", "start"))
    starts = repeated.groupBy("no").agg(F.collect_list("start").alias("starts"))
    told = scanned.drop("anchors").join(texts.drop("doc_id"), ["key_a", "key_b"])
    return told, shared.where("not copied").select("no", "doc_id", "key_a", "text").join(starts, "no")


def _removed(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    change = np.zeros(n_words + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change[:-1]) > 0


def passage_digests(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document, its words, how many of them lie in repeated windows, and the SHA-256 of the others.

    A window is ``window`` consecutive words; it is repeated if the same words also start anywhere else, in the same
    document or another.  The other words are joined by one space for the digest.  Null and empty texts have no words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone, digests = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                tokens = text.as_py().encode().split()
                removed = _removed(len(tokens), starts.values.to_numpy(), window)
                gone.append(int(removed.sum()))
                digests.append(_digest([t for t, r in zip(tokens, removed.tolist(), strict=True) if not r]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key_a"), pa.array(gone, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "key_a", "gone", "kept"])

    work = Workspace(documents.sparkSession, "passages")
    told, found = repeated_windows(documents, work, window)
    changed = found.select("doc_id", "key_a", "text", "starts").mapInArrow(cut, "doc_id long, key_a long, gone long, kept string")
    whole = F.col("copied") & (F.col("n_words") >= window)
    return work.result(told.join(changed, ["doc_id", "key_a"], "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("gone", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, F.lit(_digest([]))).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"),
    ))


def without_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without the words that lie in repeated windows; other columns stay as they are.

    White space after a removed word goes with it, and the rest of the text is unchanged.  A document that is repeated
    throughout stays with an empty text.
    """
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def shorten(text: str, starts: np.ndarray) -> str:
        at = [match.start() for match in word.finditer(text)]
        removed = _removed(len(at), starts, window).tolist()
        return text[: at[0]] + "".join(text[a:b] for a, b, gone in zip(at, [*at[1:], len(text)], removed, strict=True) if not gone)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shorten(t.as_py(), s.values.to_numpy()) for t, s in zip(batch.column("text"), batch.column("starts"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key_a"), pa.array(texts, pa.string())], ["_id", "_key", "_text"])

    work = Workspace(documents.sparkSession, "passages")
    told, found = repeated_windows(documents, work, window)
    changed = found.select("doc_id", "key_a", "text", "starts").mapInArrow(cut, "_id long, _key long, _text string")
    copied = told.where(F.col("copied") & (F.col("n_words") >= window)).select("doc_id", "key_a", F.lit("")).distinct()
    changed = changed.union(copied)
    own = {c: documents[f"`{c}`"] for c in documents.columns}
    columns = [F.coalesce(changed["_text"], own[c]).alias(c) if c == "text" else own[c] for c in own]
    same = (known_id() == changed["_id"]) & (text_key()[0] == changed["_key"])
    return work.result(documents.join(changed, same, "left").select(*columns))

"""Finding the texts that may share a long passage with another, by sampled short windows.

Every long window contains at least one sampled short one: the one with the least hash among all short windows inside.
The choice depends on content alone, so two copies of a passage sample the same short windows.  Texts whose sampled
windows occur nowhere else cannot repeat a long window and need no further look.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.workspace import Workspace

NOT_A_WINDOW = np.uint64(0xFFFFFFFFFFFFFFFF)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) over every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def valid_starts(first: np.ndarray, n_units: int, length: int) -> np.ndarray:
    """Which units of a block start a window of ``length`` units that stays in one row; ``first`` as from ``words``."""
    change = np.zeros(n_units + 1, np.int64)
    has = np.diff(first) >= length
    np.add.at(change, first[:-1][has], 1)
    np.add.at(change, first[1:][has] - length + 1, -1)
    return np.cumsum(change[:-1]) > 0


def sample(short: np.ndarray, first: np.ndarray, short_length: int, long_length: int) -> np.ndarray:
    """Positions of the sampled short windows of a block, given the hashes of all its short windows."""
    n_units, width = int(first[-1]), long_length - short_length + 1
    if n_units < long_length:
        return np.zeros(0, np.int64)
    hashes = np.full(n_units + width, NOT_A_WINDOW)
    hashes[: len(short)] = short
    hashes[:n_units][~valid_starts(first, n_units, short_length)] = NOT_A_WINDOW
    least = sliding(hashes, width, np.minimum)[:n_units]
    least[~valid_starts(first, n_units, long_length)] = 0
    # A short window is sampled if it is the least of some long window, which starts at most width - 1 before it.
    reach = sliding(np.concatenate([np.zeros(width - 1, np.uint64), least]), width, np.maximum)
    return np.flatnonzero((reach == hashes[:n_units]) & (hashes[:n_units] != NOT_A_WINDOW))


NO_ID = -(1 << 63)


def known_id() -> Column:
    """The document id, or a stand-in where it is null, so that joins meet such documents too."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")


def text_key() -> list[Column]:
    """Two 64-bit hashes that name a text by its content."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]


def distinct_texts(scanned: DataFrame) -> DataFrame:
    """Per text key, the smallest id that carries the text, and whether it occurs more than once."""
    return scanned.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("doc_id"), (F.count("*") > 1).alias("copied"))


def shared_anchors(scanned: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """Per distinct text that has some, the ``anchors`` that occur again in it or in another text, and how often each does.

    Copies of a text do not count as others.  Counting combines equal hashes before the shuffle, and the join that
    follows has one row per hash on one side, so a passage that very many texts share makes no pairs.
    """
    rows = (
        scanned.where("size(anchors) > 0").join(texts, ["key_a", "key_b", "doc_id"])
        .select("doc_id", "key_a", "copied", F.explode("anchors").alias("anchor"))
    )
    # Written first: the join then deals out both sides itself, and Spark can split the partition of a hot anchor.
    again = work.save(rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    return rows.join(again, "anchor").groupBy("doc_id", "key_a").agg(F.first("copied").alias("copied"), F.collect_set(F.struct("anchor", "n")).alias("anchors"))


def candidate_texts(documents: DataFrame, shared: DataFrame, work: Workspace) -> DataFrame:
    """The whole texts that share anchors, numbered by ``no``."""
    texts = documents.select(known_id(), text_key()[0], "text")
    return work.save(texts.join(shared, ["doc_id", "key_a"]).withColumn("no", F.monotonically_increasing_id()))

"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.anchors import text_key
from urbancarbon.llm.components import connected_components
from urbancarbon.llm.workspace import Workspace

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased: a bit is 1 if over half the shingles' hashes have it.

    Repeated shingles count each time.  A shorter text is one shingle; a text without words has the fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    line, size = b" ".join(tokens), min(shingle_words, len(tokens))
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document, ``doc_id``, the key of its text, and its ``fingerprint`` as a signed 64-bit number."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(3)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found.view(np.int64))], ["doc_id", "key_a", "key_b", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), *text_key(), "text").mapInArrow(measure, "doc_id long, key_a long, key_b long, fingerprint long")


PAIRS = 0x5555555555555555
GROUPS_EQUAL = 3


def _grid_masks(max_bits: int) -> list[int]:
    """Masks of ``GROUPS_EQUAL`` out of ``max_bits + GROUPS_EQUAL`` groups of two-bit segments, as signed numbers."""
    groups = np.array_split(np.arange(32), max_bits + GROUPS_EQUAL)
    masks = [sum(3 << int(2 * s) for g in some for s in g) for some in combinations(groups, GROUPS_EQUAL)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ``node`` values whose distinct fingerprints differ in at most ``max_bits`` bits.

    Each fingerprint becomes a vector of bit counts, one per two-bit segment.  The Manhattan distance of two vectors
    is never more than the number of differing bits.  With the segments in ``max_bits + 3`` groups, two vectors that
    close agree wholly in at least three groups, so joining the grid cells of every choice of three groups meets each
    pair.  The join keeps those within the distance by their counts and then by their bits.
    """
    fp = F.col("fingerprint")
    upper = F.shiftrightunsigned(fp, 1)
    counts = fp.bitwiseXOR(upper).bitwiseAND(F.lit(PAIRS)).bitwiseOR(F.shiftleft(fp.bitwiseAND(upper).bitwiseAND(F.lit(PAIRS)), 1))
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), counts.bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(_grid_masks(max_bits))]))
    placed = nodes.select("node", "fingerprint", counts.alias("counts"), cells.alias("at")).select("node", "fingerprint", "counts", "at.mask", "at.cell")
    one, two = placed.alias("one"), placed.alias("two")
    differ = F.col("one.counts").bitwiseXOR(F.col("two.counts"))
    # Two-bit counts are 0, 1 or 2; they are two apart only where just the upper bit differs.
    ones, twos = differ.bitwiseAND(F.lit(PAIRS)), F.shiftrightunsigned(differ, 1).bitwiseAND(F.bitwise_not(differ)).bitwiseAND(F.lit(PAIRS))
    return one.join(
        two,
        (F.col("one.mask") == F.col("two.mask")) & (F.col("one.cell") == F.col("two.cell"))
        & (F.col("one.fingerprint") < F.col("two.fingerprint"))
        & (F.bit_count(ones) + 2 * F.bit_count(twos) <= max_bits)
        & (F.bit_count(F.col("one.fingerprint").bitwiseXOR(F.col("two.fingerprint"))) <= max_bits),
    ).select(F.col("one.node").alias("a"), F.col("two.node").alias("b"))


def simhash_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document, its fingerprint (16 hex digits) and ``component_id``, the smallest id reachable over links.

    Documents with fingerprints at most ``max_bits`` bits apart are linked.  Equal fingerprints, such as those of
    copies, are one node from the start, so a large group of copies makes no pairs.  Texts without words share the
    fingerprint 0.  A document without an id gets a fingerprint, links with nothing, and its ``component_id`` is null.
    """
    work = Workspace(documents.sparkSession, "simhash")
    marked = work.save(fingerprints(documents, shingle_words))
    nodes = work.save(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    joined = connected_components(fingerprint_links(nodes, max_bits), work)
    named = nodes.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return work.result(marked.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
    ))


def keep_one_of_each(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without the near copies: of each group the one with the smallest id, and those without an id.

    Groups are made of texts, not of ids: where an id occurs on several rows, only rows whose text is a near copy go.
    """
    work = Workspace(documents.sparkSession, "near-copies")
    marked = work.save(fingerprints(documents.where("doc_id is not null"), shingle_words))
    rows = marked.groupBy("fingerprint", "doc_id", "key_a", "key_b").agg(F.count("*").alias("rows"))
    first = F.min(F.struct("doc_id", "key_a", "key_b", "rows")).alias("first")
    nodes = work.save(rows.groupBy("fingerprint").agg(first).withColumn("node", F.col("fingerprint")))
    joined = connected_components(fingerprint_links(nodes, max_bits), work)
    firsts = nodes.join(joined, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    kept = work.result(firsts.select(*(F.col(f"first.{c}").alias(f"_{c}") for c in ("doc_id", "key_a", "key_b", "rows"))))
    columns = [documents[f"`{c}`"] for c in documents.columns]
    key_a, key_b = text_key()
    found = documents.join(kept, (F.col("doc_id").cast("long") == kept["_doc_id"]) & (key_a == kept["_key_a"]) & (key_b == kept["_key_b"]))
    # Rows with equal ids and texts: the same one stays in every run.
    repeated = found.where("_rows > 1").groupBy("_doc_id", "_key_a", "_key_b").agg(F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias("row"))
    return found.where("_rows = 1").select(*columns).union(repeated.select("row.*")).union(documents.where("doc_id is null"))

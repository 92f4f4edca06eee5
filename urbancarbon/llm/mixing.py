"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbancarbon.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
SEED = 7
#: Draws are told apart by so many bits, which bounds the rows that one source has in the search for its cut.
DRAW_BITS = 20
#: A table with one short row per source is broadcast up to this many rows, which is a few megabytes.
BROADCAST_SOURCES = 50_000


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size; the excess goes to the others by weight."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        share = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * share > most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * share
        total -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: float = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document, in place of columns so named.

    ``size`` counts the words of the text, and a null text has none.  Sources in code point order, null last, get the
    weights in turn and together ``total_share`` of all words.  A source's repetition rate is its target over its
    size.  A document comes floor(rate) times, and once more with about the rest as its chance: if its draw lies below the
    source's cut.  Draws are hashes of the seed, the id and the text, so reruns agree, and documents without an id or with a
    repeated one draw for themselves; rows equal in both are taken together.  The cut lies where the words of the draws below
    it come nearest to what the target still lacks, so a source misses its target by half a document at most, but for draws
    that agree in their first ``DRAW_BITS`` bits.  A source without words has the target 0 and gives nothing.

    One short row per source comes to the driver.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS)
    measured = documents.drop("source_size", "target", "copies").withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    drawn = measured.groupBy("source", draw.alias("draw")).agg(F.sum("size").alias("words")).checkpoint()
    found = drawn.groupBy("source").agg(F.sum("words").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row["n"] for row in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total_share * sum(sizes), most_copies)
    rates = [min(aim / n, most_copies) if n else 0.0 for n, aim in zip(sizes, aims, strict=True)]
    rows = [(row["source"], n, aim, int(rate), aim - int(rate) * n) for row, n, aim, rate in zip(found, sizes, aims, rates, strict=True)]
    table = spark.createDataFrame(rows, "_source string, source_size long, target double, _whole int, _lacking double")
    below = F.sum("words").over(Window.partitionBy("source").orderBy("draw")) - F.col("words") / 2
    cuts = drawn.withColumn("below", below).join(table, drawn["source"].eqNullSafe(table["_source"])).where("below <= _lacking")
    table = table.join(cuts.groupBy(F.col("source").alias("_cut_source")).agg(F.max("draw").alias("_cut")), F.col("_source").eqNullSafe(F.col("_cut_source")), "left").drop("_cut_source")
    table = F.broadcast(table) if len(sizes) <= BROADCAST_SOURCES else table
    copies = F.col("_whole") + F.coalesce(draw <= F.col("_cut"), F.lit(False)).cast("int")
    joined = measured.join(table, measured["source"].eqNullSafe(table["_source"])).withColumn("copies", F.when(F.col("source_size") > 0, copies).otherwise(0))
    return joined.drop("_source", "_whole", "_lacking", "_cut")


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixture itself: each document as often as it is taken, with the columns it came with."""
    mixed = mix_sources(documents.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")), **settings)
    return mixed.select("_row", F.explode(F.array_repeat("_row", F.col("copies"))).alias("_copy")).select("_copy.*")

"""Which words set a source apart from its language, and how far the sources of a language lie apart.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z in lower case.  A language keeps the terms that enough
of its documents use.  A term's share in a group is a whole number of billionths, so every result is exact.

Shares depend on a term only through its counts.  Terms with the same counts therefore form one cell, shares are worked out
once a cell, and cells are ranked by how many terms they hold.  Only the cells that reach the ranks asked for are opened
into terms again.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbancarbon.llm.terms import pieces, word_table
from urbancarbon.llm.workspace import Workspace

LETTERS = word_table(string.ascii_lowercase.encode())
#: Distinct terms that a task holds before it hands its counts on.
HELD_TERMS = 400_000
BILLION = 1_000_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: uses and documents.  Each source also gives a row without a term."""
    groups: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in groups.items():
            yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip((lang, source, None, 0, 0), types, strict=True)], names)
            terms = list(uses)
            for at in range(0, len(terms), 50_000):
                some = terms[at : at + 50_000]
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(some)), pa.repeat(pa.scalar(source, pa.string()), len(some)), pa.array(some, pa.binary()).cast(pa.string()),
                                                  pa.array([uses[t] for t in some], pa.int64()), pa.array([documents[t] for t in some], pa.int64())], names)
        groups.clear()

    names = ["lang", "source", "term", "n", "documents"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text"), strict=True):
            uses, documents = groups[lang, source]
            distinct: set[bytes] = set()
            for piece in pieces(text.as_py(), LETTERS):
                words = piece.split()
                uses.update(words)
                distinct.update(words)
            documents.update(distinct)
        if sum(len(uses) for uses, _ in groups.values()) > HELD_TERMS:
            yield from counted()
    yield from counted()


def term_counts(documents: DataFrame, min_documents: int = 30) -> DataFrame:
    """Uses of every kept term per language and source (``n``) and per language (``lang_n``).

    ``first`` marks one row of each term and language.  Every source also has a row with a null term and no uses.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    # Both steps need the rows of a term together, and tasks have added up their own, so one shuffle does.
    counts = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("documents").over(term).alias("documents"),
                           (F.col("source") == F.min("source").over(term)).alias("first"))
    return counts.where(F.col("term").isNull() | (F.col("documents") >= min_documents)).drop("documents")


def share(n: str, total: str, terms: str, smoothing: int) -> Column:
    """One more than the term's smoothed share in whole billionths, exact for counts of any size."""
    return F.expr(f"1 + (cast({n} + {smoothing} as decimal(20, 0)) * {BILLION}BD) div cast(greatest({total} + {smoothing} * {terms}, 1) as decimal(20, 0))")


def telling_terms(counts: DataFrame, sizes: DataFrame, top: int, smoothing: int) -> DataFrame:
    """Per source, the terms whose share exceeds the language's by most."""
    source = ["lang", "source"]
    cells = counts.where("n > 0").groupBy(*source, "n", "lang_n").agg(F.count(F.lit(1)).alias("terms")).join(sizes, source)
    above = share("n", "size", "vocabulary", smoothing) - share("lang_n", "lang_size", "vocabulary", smoothing)
    cells = cells.withColumn("value", above).where("value > 0").select(*source, "n", "lang_n", "value", "terms")
    # Every value stands for a term at least, so the ranks asked for end within as many values.
    down = Window.partitionBy(*source).orderBy(F.desc("value"))
    values = cells.groupBy(*source, "value").agg(F.sum("terms").alias("terms"))
    values = values.withColumn("place", F.row_number().over(down)).where(F.col("place") <= top)
    values = values.withColumn("before", F.sum("terms").over(down) - F.col("terms")).where(F.col("before") < top)
    opened = cells.drop("terms").join(values.select(*source, "value", "before"), [*source, "value"])
    terms = counts.where("n > 0").select(*source, "n", "lang_n", "term").join(opened, [*source, "n", "lang_n"])
    within = F.row_number().over(Window.partitionBy(*source, "value").orderBy("term"))
    terms = terms.withColumn("within", within).where(F.col("within") <= top)
    return terms.select(*source, F.lit("term").alias("part"), F.col("term").alias("item"), "value", (F.col("before") + F.col("within")).cast("int").alias("rank")).where(F.col("rank") <= top)


def source_distances(counts: DataFrame, sizes: DataFrame, smoothing: int) -> DataFrame:
    """For every two sources of a language, the sum of the differences between their shares of all kept terms.

    Only terms that both use are paired.  For the others one side has the share of an unused term, so they are added up by
    cells, as if no term were shared, and each shared term then corrects the sum.
    """
    sizes = sizes.withColumn("zero", share("0", "size", "vocabulary", smoothing))
    used = counts.where("n > 0").join(sizes, ["lang", "source"]).select("lang", "term", "source", share("n", "size", "vocabulary", smoothing).alias("p"))
    pairs = sizes.select("lang", "vocabulary", F.col("source").alias("a"), F.col("zero").alias("zero_a")).join(sizes.select("lang", F.col("source").alias("b"), F.col("zero").alias("zero_b")), "lang").where("a < b")
    cells = used.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("terms"))
    both = used.withColumnsRenamed({"source": "a", "p": "p_a"}).join(used.withColumnsRenamed({"source": "b", "p": "p_b"}), ["lang", "term"]).where("a < b")
    unused = "abs(zero_a - zero_b)"
    parts = [
        pairs.selectExpr("lang", "a", "b", f"vocabulary * {unused} AS value"),
        cells.withColumnRenamed("source", "a").join(pairs, ["lang", "a"]).selectExpr("lang", "a", "b", f"terms * (abs(p - zero_b) - {unused}) AS value"),
        cells.withColumnRenamed("source", "b").join(pairs, ["lang", "b"]).selectExpr("lang", "a", "b", f"terms * (abs(zero_a - p) - {unused}) AS value"),
        both.join(pairs, ["lang", "a", "b"]).selectExpr("lang", "a", "b", f"abs(p_a - p_b) - abs(p_a - zero_b) - abs(zero_a - p_b) + {unused} AS value"),
    ]
    # Each part is added up before the shuffle.
    distances = reduce(DataFrame.unionByName, parts).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    directed = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return distances.select("lang", "value", directed).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def audit_sources(documents: DataFrame, min_documents: int = 30, top: int = 50, smoothing: int = 5) -> DataFrame:
    """Distances between the sources of each language, and the ``top`` terms that tell each source from its language.

    Result: lang, source, part (``pair`` or ``term``), item (the other source, or the term), value in billionths, and rank
    within source and part, the largest value first and equal ones in the order of their UTF-8 bytes.  There is a row for
    every two sources of a language, so the result grows with their square.

    Null texts, languages and sources count as empty strings.  Repeated rows count each time.  Where a language keeps no
    term its sources are 0 apart; an empty table gives no rows.  Columns other than text, lang and source play no part.
    """
    work = Workspace(documents.sparkSession, "source-audit")
    counts = work.save(term_counts(documents, min_documents))
    languages = counts.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("vocabulary"))
    sizes = work.save(counts.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(languages, "lang"))
    return work.result(source_distances(counts, sizes, smoothing).unionByName(telling_terms(counts, sizes, top, smoothing)))

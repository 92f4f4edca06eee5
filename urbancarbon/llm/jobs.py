"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbancarbon.llm import bpe, bytespans, divergence, language, licenses, maintext, mixing, passages, quality, simhash, vectors, warc
from urbancarbon.sources.tables import read_table


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, whether the fixed rules refuse it, and whether it is kept."""
    documents = read_table(spark, root, "documents")
    model = quality.fit_quality(documents, read_table(spark, root, "labels"))
    return quality.judge_quality(documents, model, ["doc_id"])


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.simhash_groups(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages that the corpus repeats, and a digest of the rest."""
    return passages.passage_digests(read_table(spark, root, "documents"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mixture takes, beside its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    return bpe.token_digests(read_table(spark, root, "documents"))


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return maintext.extract_main_text(read_table(spark, root, "pages"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, root, "documents")
    return language.identify_languages(documents, *language.learn_languages(documents.where(~language.held_out())))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """What the records say after all pages were written to web archives and read back."""
    return warc.archive_pages(read_table(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def close_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of nearly equal embeddings with the same label."""
    return vectors.close_vectors(read_table(spark, root, "embeddings"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document lie in byte strings that the corpus repeats, and a digest of the rest."""
    return bytespans.string_digests(read_table(spark, root, "documents"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that tell each from its language."""
    return divergence.audit_sources(read_table(spark, root, "documents"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License mentions, notices and texts in every document."""
    return licenses.license_labels(read_table(spark, root, "documents"))

"""Requests as they land: continuous validation and assessment with Structured Streaming.

Landed request rows (Parquet files with the ``requests`` columns) are read as a
file stream.  Each micro-batch is handled in ``foreachBatch``:

* accepted features and the quarantine of refused requests are written to
  ``<output>/features/batch=<id>`` and ``<output>/quarantine/batch=<id>`` with
  overwrite, so a batch replayed after a stop replaces its own earlier output
  instead of adding to it;
* the assessment stream also runs ``assess_new_contents`` against a result
  store, whose manifest makes a replayed content a reuse rather than new work.

Progress lives in the checkpoint folder, so a restarted query resumes with the
first batch not yet committed.  ``trigger(availableNow=True)`` processes what has
landed and stops, which suits scheduled runs and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assessment as A
from ..operators import requests as R
from ..plans.requests import Catalogues, assess_new_contents
from ..session import run_dir
from ..sources import result_store as S
from ..sources.tables import stream_source

REQUEST_SCHEMA = ("request_id bigint, received_at timestamp, submitted_at timestamp, channel string, "
                  "export_format string, payload string")


def landed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                  glob: str | None = None) -> DataFrame:
    """Stream of landed request rows; each file is read whole, payloads spanning many lines included."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(landing)


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def validate_batch(batch: DataFrame, batch_id: int, output: str) -> DataFrame:
    """Validate one micro-batch; write its features and quarantine; return the checked requests."""
    parsed = R.parse_requests(batch).select("request_id", "received_at", "export_format", "stage", "features",
                                            "collection_type")
    path = f"{output}/checked/batch={batch_id}"
    _write_batch(parsed, path)
    checked = batch.sparkSession.read.parquet(path)
    _write_batch(R.accepted_features(checked), f"{output}/features/batch={batch_id}")
    _write_batch(R.rejected_requests(checked), f"{output}/quarantine/batch={batch_id}")
    return checked


def run_ingest_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      files_per_batch: int | None = None, glob: str | None = None) -> None:
    """Validate everything landed so far, resuming from ``checkpoint``, and stop."""
    query = (landed_stream(spark, landing, files_per_batch, glob).writeStream
             .foreachBatch(lambda df, batch_id: validate_batch(df, batch_id, output))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_features(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/features").select(*R.FEATURE_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/quarantine").select("request_id", "stage", "received_at")


def request_ingest_stream(spark: SparkSession, root: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream the landed ``requests`` table through validation; return the accepted features."""
    out = output or run_dir(spark, "request_ingest_stream")
    landing, glob = stream_source(spark, root, "requests")
    run_ingest_stream(spark, landing, out, checkpoint or f"{out}/_checkpoint", glob=glob)
    return read_features(spark, out)


def assess_batch(batch: DataFrame, batch_id: int, output: str, store: str, cat: Catalogues,
                 params: A.AssessmentParameters) -> None:
    checked = validate_batch(batch, batch_id, output)
    accepted = checked.where(F.col("stage").isNull()).select(
        "request_id", "received_at", "export_format", R.fingerprint(checked).alias("fingerprint"),
        F.size("features").cast("bigint").alias("n_features"), "features", "collection_type")
    status = assess_new_contents(accepted, cat, store, params)
    _write_batch(status, f"{output}/status/batch={batch_id}")


def run_assess_stream(spark: SparkSession, landing: str, catalogue_root: str, output: str, store: str,
                      checkpoint: str, params: A.AssessmentParameters = A.DEFAULT_PARAMETERS,
                      files_per_batch: int | None = None, glob: str | None = None) -> None:
    """Validate and assess everything landed so far, resuming from ``checkpoint``, and stop."""
    cat = Catalogues.read(spark, catalogue_root)
    query = (landed_stream(spark, landing, files_per_batch, glob).writeStream
             .foreachBatch(lambda df, batch_id: assess_batch(df, batch_id, output, store, cat, params))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_assessed(spark: SparkSession, output: str, store: str) -> DataFrame:
    """Per accepted request building: its figures from the store and whether they were new or reused."""
    status = spark.read.parquet(f"{output}/status").select("request_id", "fingerprint", "basis", "status")
    saved = S.read_results(spark, store)
    return status.join(saved, ["fingerprint", "basis"]).select("request_id", "feature_pos", "fingerprint", "status",
                                                   "reason", *A.METRICS)


def assess_stream(spark: SparkSession, root: str, output: str | None = None, store: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Stream the landed ``requests`` table through validation and assessment; return the figures."""
    out = output or run_dir(spark, "assess_stream")
    store = store or f"{out}/store"
    landing, glob = stream_source(spark, root, "requests")
    run_assess_stream(spark, landing, root, out, store, checkpoint or f"{out}/_checkpoint", glob=glob)
    return read_assessed(spark, out, store)

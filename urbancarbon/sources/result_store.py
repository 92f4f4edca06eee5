"""A folder of saved emission results and the manifest that lists them.

Layout below the store folder:

* ``results/run_id=<id>/``: per building of each assessed content, the six
  figures keyed by ``(fingerprint, feature_pos)``; one folder per run;
* ``manifest/``: one row per assessed content, appended only after that run's
  results are written.

A content has one manifest row per ``basis``, the hash of the parameters and catalogues
that its figures come from, so changed ones never give back older figures.

Readers take results only through the manifest, joined on ``(fingerprint,
run_id)``.  A run that stops before its manifest rows are appended leaves
results that no reader sees, and the next run assesses those contents again, so
a replayed batch neither loses nor repeats work.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("first_request_id", T.LongType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("has_csv_report", T.BooleanType()),
    T.StructField("report_name", T.StringType()),
    T.StructField("basis", T.StringType()),
    T.StructField("run_id", T.StringType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def manifest_path(store: str) -> str:
    return f"{store.rstrip('/')}/manifest"


def results_path(store: str) -> str:
    return f"{store.rstrip('/')}/results"


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    path = manifest_path(store)
    if not _exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_results(spark: SparkSession, store: str) -> DataFrame:
    """Saved building results of every content the manifest lists, with the ``basis`` they were computed on."""
    manifest = read_manifest(spark, store).select("fingerprint", "basis", "run_id")
    path = results_path(store)
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).join(manifest, ["fingerprint", "run_id"])


def new_run_id() -> str:
    return uuid.uuid4().hex


def write_results(results: DataFrame, store: str, run_id: str) -> None:
    results.write.mode("errorifexists").parquet(f"{results_path(store)}/run_id={run_id}")


def append_manifest(rows: DataFrame, store: str, run_id: str, basis: str) -> None:
    """Append manifest rows for contents the manifest does not list yet on this basis."""
    spark = rows.sparkSession
    known = read_manifest(spark, store).where(F.col("basis") == basis).select("fingerprint")
    fresh = rows.join(known, "fingerprint", "left_anti").withColumn("basis", F.lit(basis)).withColumn("run_id", F.lit(run_id))
    fresh.select(*MANIFEST_SCHEMA.fieldNames()).write.mode("append").parquet(manifest_path(store))

"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that the jobs are tuned for.  They are applied only where the caller has
# not set them, so a cluster's own configuration always wins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables and job outputs go below it, so that every executor
    can read them and a lost executor loses nothing.  Only a local session with no
    such setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="urbancarbon-")
    sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/urbancarbon/{job}/{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended SQL settings that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def spread(df, min_partitions: int | None = None):
    """Spread CPU-heavy per-row work over the cluster when the input has few partitions.

    A large table already arrives in many scan partitions and is returned as is;
    a table stored as one or a few row groups is repartitioned round-robin so that
    expensive row-level expressions use every core.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def python_partitions(spark: SparkSession) -> int:
    """Partitions for a stage whose rows go through a Python UDF one by one.

    Adaptive execution merges small shuffle partitions by byte size, which would
    put a few megabytes of geometry, each row costly in Python, into one task; an
    explicit count keeps such a stage spread over the cluster.
    """
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYER_TABLES = ("footprints", "parcels", "land_use", "districts")
CATALOGUE_TABLES = ("archetypes", "constructions", "materials", "glazing", "use_mapping")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name pattern for streaming a table, be it one file or a folder of part files.

    A file stream watches folders only, so a single file is found in the folder that holds it.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(root, name), None
    return root, f"{name}.parquet"

"""Census validation jobs over a folder of tables.

Each job reads ``footprints`` and/or ``census`` from ``root`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import census as C
from ..session import run_dir
from ..sources.tables import read_table
from ..sources.writers import write_comparison_csv, write_parquet


def comparison_table(spark: SparkSession, root: str, output: str | None = None,
                     fix_labels: bool = False) -> DataFrame:
    """Compare residential counts and floor areas per postal prefix with the census.

    The table is also written as CSV with a header to ``output`` (default: a new
    folder below the shared work folder).
    """
    table = C.comparison_table(read_table(spark, root, "footprints"), read_table(spark, root, "census"))
    table = spark.read.schema(table.schema).parquet(write_parquet(table, f"{run_dir(spark, 'comparison_table')}/table"))
    write_comparison_csv(table, output or run_dir(spark, "comparison_table"), fix_labels)
    return table


def district_codes(spark: SparkSession, root: str) -> DataFrame:
    return C.district_codes(read_table(spark, root, "footprints"))


def summarize_by_floors(spark: SparkSession, root: str) -> DataFrame:
    return C.summarize_by_floors(read_table(spark, root, "footprints"))


def summarize_by_height(spark: SparkSession, root: str) -> DataFrame:
    return C.summarize_by_height(read_table(spark, root, "footprints"))


def height_quality(spark: SparkSession, root: str) -> DataFrame:
    return C.height_quality(read_table(spark, root, "footprints"))


def missing_code_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.missing_code_summary(read_table(spark, root, "footprints"))


def census_pivot(spark: SparkSession, root: str) -> DataFrame:
    return C.census_pivot(read_table(spark, root, "census"))


def census_units_area(spark: SparkSession, root: str) -> DataFrame:
    return C.census_units_area(read_table(spark, root, "census"))


def unit_share(spark: SparkSession, root: str) -> DataFrame:
    return C.unit_share(read_table(spark, root, "footprints"))


def area_share(spark: SparkSession, root: str) -> DataFrame:
    return C.area_share(read_table(spark, root, "footprints"))


def prefix_coverage(spark: SparkSession, root: str) -> DataFrame:
    return C.prefix_coverage(read_table(spark, root, "footprints"), read_table(spark, root, "census"))


def sorted_codes(spark: SparkSession, root: str) -> DataFrame:
    return C.sorted_codes(read_table(spark, root, "census"))


def top_postal_codes(spark: SparkSession, root: str) -> DataFrame:
    return C.top_postal_codes(read_table(spark, root, "footprints"))


def census_differences(spark: SparkSession, root: str) -> DataFrame:
    """Differences of building counts and floor areas from the census, under two assumptions on dwelling size."""
    return C.census_differences(read_table(spark, root, "footprints"), read_table(spark, root, "census"))


def summarize_by_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """Residential buildings and floor area of every census code; undeclared floors come from the height."""
    summary = C.summarize_by_multiplier(read_table(spark, root, "footprints"), C.floors_or_height(), function_value=C.RESIDENTIAL)
    codes = read_table(spark, root, "census").select(F.col("ALT_GEO_CODE").alias("code")).distinct()
    return C.align_to_codes(summary, codes)


def align_to_codes(spark: SparkSession, root: str) -> DataFrame:
    """Building count and floor area of every use in every census code, zeros included."""
    codes = read_table(spark, root, "census").select(F.col("ALT_GEO_CODE").alias("code"))
    return C.uses_by_code(read_table(spark, root, "footprints"), codes)

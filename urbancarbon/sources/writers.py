"""Sinks: CSV reports, Parquet tables and line-delimited GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Headings of the comparison CSV, in the order the validation report writes them.
# The historical report put the height-based figure under "Cleaned Total Area" and
# the floor-based one under "Cleaned Total Area (with proxy)"; ``fix_labels`` swaps
# them back so that each heading names its own figure.
COMPARISON_HEADINGS = {
    "code": "Code",
    "cleaned_units": "Cleaned Units",
    "census_units": "Census Units",
    "unit_difference": "Units Difference",
    "area_by_height": "Cleaned Total Area",
    "area_by_floors": "Cleaned Total Area (with proxy)",
    "census_area": "Census Total Area",
}


def write_csv(df: DataFrame, path: str, headings: dict | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with a header line, renaming columns by ``headings``."""
    if headings:
        df = df.select([df[c].alias(headings.get(c, c)) for c in df.columns])
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)
    return path


def write_comparison_csv(table: DataFrame, path: str, fix_labels: bool = False) -> str:
    headings = dict(COMPARISON_HEADINGS)
    if fix_labels:
        headings["area_by_height"], headings["area_by_floors"] = (
            headings["area_by_floors"], headings["area_by_height"])
    return write_csv(table.orderBy("code"), path, headings)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list | None = None) -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path

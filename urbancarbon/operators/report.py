"""Per-building emission reports: the 16-column table with TOTAL rows, and JSON results.

The report totals follow the historical report by default: each total adds the
opening, envelope and component figures, although the component figure is
already opening plus envelope, so every total counts each emission twice.
``totals='net'`` adds opening and envelope only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .assessment import METRICS

REPORT_COLUMNS = [
    "building_index", "feature_id", "name", "address", "function", "height", "year_of_construction",
    *METRICS, "total_embodied_emissions", "total_end_of_life_emissions", "total_lca_emissions",
]
TOTAL_LABEL = "TOTAL"


def _totals(totals: str) -> dict:
    if totals not in ("doubled", "net"):
        raise ValueError("totals must be 'doubled' or 'net'")
    parts = ["opening", "envelope"] + (["component"] if totals == "doubled" else [])
    emb = sum((F.col(f"{p}_embodied_emissions") for p in parts[1:]), F.col(f"{parts[0]}_embodied_emissions"))
    eol = sum((F.col(f"{p}_end_of_life_emissions") for p in parts[1:]), F.col(f"{parts[0]}_end_of_life_emissions"))
    return {"total_embodied_emissions": emb, "total_end_of_life_emissions": eol}


def report_rows(results: DataFrame, totals: str = "doubled") -> DataFrame:
    """Building rows of the report, keyed by ``request_id``; a missing figure reads as 0.0.

    ``results`` holds one row per request building with ``feature_pos``, the
    building attributes and the six figures.
    """
    r = results.select(
        "request_id",
        (F.col("feature_pos") + 1).cast("bigint").alias("building_index"),
        F.col("feature_id").cast("string").alias("feature_id"),
        "name", "address", "function", "height", "year_of_construction",
        *(F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in METRICS),
    )
    r = r.withColumns(_totals(totals))
    return r.withColumn("total_lca_emissions",
                        F.col("total_embodied_emissions") + F.col("total_end_of_life_emissions"))


def total_rows(rows: DataFrame) -> DataFrame:
    """One TOTAL row per request that has at least one building row.

    A grouped sum: partitions add their rows before the shuffle on ``request_id``.
    """
    summed = [*METRICS, "total_embodied_emissions", "total_end_of_life_emissions", "total_lca_emissions"]
    t = rows.groupBy("request_id").agg(*(F.sum(c).alias(c) for c in summed))
    return t.select(
        "request_id", F.lit(None).cast("bigint").alias("building_index"), F.lit(TOTAL_LABEL).alias("feature_id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("address"),
        F.lit(None).cast("string").alias("function"), F.lit(None).cast("double").alias("height"),
        F.lit(None).cast("int").alias("year_of_construction"), *summed)


def emissions_report(results: DataFrame, totals: str = "doubled") -> DataFrame:
    """Building rows and a TOTAL row for every request in ``results``."""
    rows = report_rows(results, totals)
    return rows.unionByName(total_rows(rows)).select("request_id", *REPORT_COLUMNS)


def emissions_json(results: DataFrame) -> DataFrame:
    """One JSON array per request: the six named figures of each building, in payload order.

    A request's buildings all came in one payload, so one request's array is of
    the same size as the request itself.
    """
    per_building = F.struct(F.col("feature_pos"), F.struct(*(F.col(m) for m in METRICS)).alias("m"))
    grouped = results.groupBy("request_id").agg(F.sort_array(F.collect_list(per_building)).alias("b"))
    return grouped.select(
        "request_id", F.size("b").cast("bigint").alias("n_buildings"),
        F.to_json(F.transform("b", lambda x: x["m"]), {"ignoreNullFields": "false"}).alias("emissions"))


def request_totals(results: DataFrame) -> DataFrame:
    """Per request: buildings assessed, buildings whose lookups failed (by reason) and the six figures summed.

    Failed buildings add nothing to the sums; ``n_failed`` and ``reasons`` say how
    much of the request the sums cover.  A grouped sum, combined per partition
    before the shuffle on ``request_id``.
    """
    failed = F.col("reason").isNotNull()
    return results.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.count_if(failed).alias("n_failed"),
        F.array_sort(F.collect_set("reason")).alias("reasons"),
        *(F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in METRICS),
    )

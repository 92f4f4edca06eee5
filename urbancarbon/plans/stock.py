"""Whole-stock jobs over a folder of tables: emissions per postal prefix and materials held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import building_stock as B
from ..session import run_dir, spread
from ..sources.tables import read_table, read_tables
from ..sources.writers import write_parquet

FOOTPRINT_COLUMNS = ["fid", "geometry", "CODE_POSTA", "function", "height", "year_of_construction"]


def assess_stock(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write one row per building of the stock, its six figures or why it was not assessed; read it back."""
    footprints = spread(read_table(spark, root, "footprints").select(*FOOTPRINT_COLUMNS))
    catalogues = read_tables(spark, root, "use_mapping", "archetypes", "opening_ratios", "constructions", "materials",
                             "glazing")
    out = output or run_dir(spark, "assess_stock")
    write_parquet(B.assess_stock(B.stock_buildings(footprints), **catalogues), out)
    return spark.read.parquet(out)


def city_emissions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Embodied and end-of-life emissions of the building stock per postal prefix."""
    return B.emissions_by_prefix(assess_stock(spark, root, output))


def material_stock(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Mass and emissions of every material and glazing that the assessed buildings hold."""
    return B.stock_materials(assess_stock(spark, root, output),
                             **read_tables(spark, root, "constructions", "materials", "glazing"))

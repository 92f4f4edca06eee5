"""Layer jobs over a folder of tables: edits, counts, geometry and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators import layers as L
from ..operators.census import RESIDENTIAL
from ..session import run_dir, spread
from ..sources import collection as C
from ..sources import layers as S
from ..sources.tables import LAYER_TABLES, read_table
from ..sources.writers import write_parquet

MERGED_COLUMNS = [
    "layer", "fid", "geometry", "CODE_POSTA", "function", "NBR_ETAGE", "height", "total_area",
    "year_of_construction", "address", "modified_at", "lot_number", "assessed_value", "zoning", "land_use",
    "use_code",
]
DUPLICATE_ATTRIBUTES = ["CODE_POSTA", "function", "NBR_ETAGE", "height", "total_area", "year_of_construction"]


def footprints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "footprints")


def _geometry_input(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Footprint columns for per-row geometry work, spread over all cores."""
    return spread(footprints(spark, root).select(*columns))


def select_values(spark: SparkSession, root: str, value: str = RESIDENTIAL) -> DataFrame:
    """Address of every footprint whose use is ``value`` (the residential label by default)."""
    return L.select_values(footprints(spark, root), "function", value)


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.layer_counts({name: read_table(spark, root, name) for name in LAYER_TABLES})


def split_layer(spark: SparkSession, root: str, n: int = 120) -> DataFrame:
    return L.split_layer(footprints(spark, root), n)


def merge_layers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stack footprints, parcels and land use from the files under ``root`` and write the result."""
    tree = S.read_layer_tree(spark, root, ["footprints", "parcels", "land_use"])
    merged = tree.select(*MERGED_COLUMNS)
    out = output or run_dir(spark, "merge_layers")
    write_parquet(merged, out)
    return spark.read.parquet(out)


def with_area(spark: SparkSession, root: str) -> DataFrame:
    return footprints(spark, root).select("fid", G.area("geometry").alias("area"))


def drop_small_footprints(spark: SparkSession, root: str) -> DataFrame:
    return L.drop_small(footprints(spark, root).select("fid", "geometry")).select("fid", "area")


def explode_parts(spark: SparkSession, root: str) -> DataFrame:
    return L.explode_parts(footprints(spark, root).select("fid", "geometry", "CODE_POSTA", "function"))


def tile_layer(spark: SparkSession, root: str) -> DataFrame:
    return L.tile_layer(footprints(spark, root))


def invalid_geometry_report(spark: SparkSession, root: str) -> DataFrame:
    return L.invalid_geometry_report(_geometry_input(spark, root, "fid", "geometry"))


def extrude_footprints(spark: SparkSession, root: str) -> DataFrame:
    return L.extrude_footprints(_geometry_input(spark, root, "fid", "geometry", "height"))


def dedupe_geometries(spark: SparkSession, root: str) -> DataFrame:
    return L.dedupe_geometries(_geometry_input(spark, root, "fid", "geometry"), keep_columns=False)


def duplicate_footprint_groups(spark: SparkSession, root: str) -> DataFrame:
    return L.duplicate_groups(_geometry_input(spark, root, "fid", "geometry", *DUPLICATE_ATTRIBUTES),
                              DUPLICATE_ATTRIBUTES)


def construction_period(spark: SparkSession, root: str) -> DataFrame:
    return L.with_construction_period(footprints(spark, root)).select("fid", "year_of_construction", "period")


def stock_by_period_and_use(spark: SparkSession, root: str) -> DataFrame:
    return L.stock_by_period_and_use(footprints(spark, root))


def write_layer(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Export footprints as line-delimited GeoJSON and as Parquet; return the GeoJSON read back."""
    out = output or run_dir(spark, "write_layer")
    layer = footprints(spark, root)
    S.write_geojson_lines(layer, f"{out}/geojson")
    write_parquet(layer, f"{out}/parquet")
    back = S.read_geojson_lines(spark, f"{out}/geojson")
    return back.select("fid", "geometry_type", "coordinates",
                       F.col("properties").getItem("CODE_POSTA").alias("CODE_POSTA"))


def edit_fields(spark: SparkSession, root: str) -> DataFrame:
    """The parcel layer without its assessed value, and with an empty area field."""
    return L.add_field(L.drop_field(read_table(spark, root, "parcels"), "assessed_value"), "Area")


def read_layer(spark: SparkSession, root: str, output: str | None = None, range_bytes: int = C.RANGE_BYTES) -> DataFrame:
    """Write the land-use layer as one GeoJSON file and read it back, each task a range of its bytes."""
    out = C.write_collection(read_table(spark, root, "land_use").select("fid", "land_use", "use_code", "geometry"),
                             output or run_dir(spark, "read_layer"))
    return C.read_layer(spark, out, "land_use string, use_code string", range_bytes)


def write_per_feature(spark: SparkSession, root: str, output: str | None = None,
                      crs: str = S.DEFAULT_CRS) -> DataFrame:
    """Write each district zone to its own folder; return each zone with the rows found there."""
    out = output or run_dir(spark, "write_per_feature")
    districts = read_table(spark, root, "districts")
    S.write_per_feature(districts, "zone_id", out, crs)
    back = spark.read.parquet(out)
    return back.groupBy(F.col("zone_id").cast("bigint").alias("zone_id")).agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("n_rows"))

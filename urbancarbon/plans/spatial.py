"""Spatial jobs over a folder of tables: joins, stock by zone, coverage, clipping and city cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.text import numeric_text
from ..operators import layers as L
from ..operators import spatial as S
from ..session import python_partitions, run_dir, spread
from ..sources.location_store import read_near, write_by_location
from ..sources.tables import read_table
from ..sources.writers import write_parquet

CITY_ZONE = 1
STORED_ZONE = 2
TOUCH_AREA = 1e-7  # intersections below this area (layer units squared) count as touching only


def _layer(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    df = read_table(spark, root, name)
    return spread(df.select(*columns) if columns else df)


def _land_use_pairs(spark: SparkSession, root: str) -> DataFrame:
    fp = _layer(spark, root, "footprints", "fid", "geometry")
    lu = _layer(spark, root, "land_use", "fid", "geometry")
    return S.intersecting_pairs(fp, lu)


def spatial_join(spark: SparkSession, root: str) -> DataFrame:
    """Each footprint with every land-use zone it touches or overlaps; unmatched footprints once with NULLs."""
    fp = _layer(spark, root, "footprints", "fid", "geometry")
    lu = _layer(spark, root, "land_use", "fid", "geometry", "land_use", "use_code")
    return S.spatial_join(fp, lu, ["land_use", "use_code"], prefix="land_use_")


def buildings_outside_land_use(spark: SparkSession, root: str) -> DataFrame:
    """Footprints with a geometry that meet no land-use zone."""
    fp = _layer(spark, root, "footprints", "fid", "geometry").where(~G.is_empty("geometry"))
    pairs = _land_use_pairs(spark, root).select(F.col("a_fid").alias("fid"))
    return fp.select("fid").join(pairs, "fid", "left_anti")


def land_use_building_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per land-use class met by some footprint: distinct footprints and the sum of their areas."""
    fp = _layer(spark, root, "footprints", "fid", "geometry")
    lu = _layer(spark, root, "land_use", "fid", "land_use")
    pairs = _land_use_pairs(spark, root)
    classes = pairs.join(lu.select(F.col("fid").alias("b_fid"), "land_use"), "b_fid").select(
        "land_use", F.col("a_fid").alias("fid")).distinct()
    areas = fp.select("fid", G.area("geometry").alias("area"))
    return classes.join(areas, "fid").groupBy("land_use").agg(
        F.count(F.lit(1)).alias("n_buildings"), F.sum("area").alias("area"))


def district_building_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per district: footprints meeting it, their areas and declared floor areas; zeros when none."""
    fp = _layer(spark, root, "footprints", "fid", "geometry", "total_area", "NBR_ETAGE")
    districts = read_table(spark, root, "districts")
    pairs = S.intersecting_pairs(fp.select("fid", "geometry"),
                                 districts.select(F.col("zone_id").alias("fid"), "geometry"))
    figures = fp.select("fid", S.area_udf("geometry").alias("area"),
                        F.coalesce(numeric_text("total_area") * numeric_text("NBR_ETAGE"), F.lit(0.0)).alias("fa"))
    stock = pairs.join(figures, F.col("a_fid") == F.col("fid")).groupBy(F.col("b_fid").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("area").alias("area"), F.sum("fa").alias("floor_area"))
    return districts.select("zone_id", "name").join(stock, "zone_id", "left").select(
        "zone_id", "name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_buildings"),
        F.coalesce(F.col("area"), F.lit(0.0)).alias("area"),
        F.coalesce(F.col("floor_area"), F.lit(0.0)).alias("floor_area"))


def footprints_per_parcel(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel: footprints touching or overlapping it, and how many of them only touch."""
    parcels = _layer(spark, root, "parcels", "fid", "geometry")
    fp = _layer(spark, root, "footprints", "fid", "geometry")
    pairs = S.overlapping_pairs(parcels, fp, TOUCH_AREA)
    counts = pairs.groupBy(F.col("a_fid").alias("parcel_fid")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("overlaps")).alias("t"))
    return parcels.select(F.col("fid").alias("parcel_fid")).join(counts, "parcel_fid", "left").select(
        "parcel_fid", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_footprints"),
        F.coalesce(F.col("t"), F.lit(0)).cast("bigint").alias("n_touch_only"))


def layer_by_location(spark: SparkSession, root: str, zone_id: int = STORED_ZONE, output: str | None = None) -> DataFrame:
    """Store the footprints by location and fetch those that meet a district, from the files near it only.

    Both layers are compared in their repaired shape; the footprints come back as they were stored.
    """
    store = write_by_location(_layer(spark, root, "footprints"), output or run_dir(spark, "layer_by_location"))
    district = S.repair(city_boundary(spark, root, zone_id).withColumn("fid", F.lit(zone_id))).drop("repaired")
    box = S.with_bounds(district).agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    if box[0] is None:
        return read_table(spark, root, "footprints").limit(0)
    near = read_near(spark, store, tuple(box))
    shapes = S.repair(near.select("fid", "geometry")).drop("repaired")
    return near.join(S.intersecting_pairs(shapes, district).select(F.col("a_fid").alias("fid")), "fid", "left_semi")


def overlapping_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct footprints that cover the same ground, with the area they share."""
    fp = _layer(spark, root, "footprints", "fid", "geometry")
    kept = fp.join(L.dedupe_geometries(fp, keep_columns=False), "fid", "left_semi")
    shapes = S.repair(kept, measured=True).where(F.col("xmin").isNotNull()).drop("repaired")
    return S.shared_ground(_materialize(shapes.withColumn("row", F.monotonically_increasing_id()), "overlapping_footprints"))


def parcel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel: its area, the area covered by the union of footprints, and their ratio."""
    parcels = _layer(spark, root, "parcels", "fid", "geometry").where(F.col("geometry").isNotNull())
    fp = _layer(spark, root, "footprints", "fid", "geometry")
    covered = S.covered_area(parcels, fp)
    base = parcels.select(F.col("fid").alias("parcel_fid"),
                          F.coalesce(S.area_udf("geometry"), F.lit(0.0)).alias("parcel_area"))
    out = base.join(covered.withColumnRenamed("fid", "parcel_fid"), "parcel_fid", "left")
    built = F.coalesce(F.col("covered_area"), F.lit(0.0))
    return out.select("parcel_fid", "parcel_area", built.alias("built_area"),
                      F.when(F.col("parcel_area") != 0, built / F.col("parcel_area")).alias("coverage"))


def city_boundary(spark: SparkSession, root: str, zone_id: int = CITY_ZONE) -> DataFrame:
    return read_table(spark, root, "districts").where(F.col("zone_id") == F.lit(zone_id)).select("geometry")


def clip_layer(spark: SparkSession, root: str) -> DataFrame:
    """Land-use zones cut to the city boundary, with their area; zones left with no area are dropped."""
    lu = _layer(spark, root, "land_use", "fid", "geometry", "land_use", "use_code")
    return S.clip_layer(lu, city_boundary(spark, root)).select("fid", "land_use", "use_code", "geometry", "area")


def repair_layer(spark: SparkSession, root: str) -> DataFrame:
    """Footprints with every invalid polygon rebuilt by the even-odd rule; all attributes kept."""
    fp = _layer(spark, root, "footprints")
    attributes = [c for c in fp.columns if c not in ("fid", "geometry")]
    return repair_footprints(fp).select("fid", "repaired", "geometry", G.area("geometry").alias("area"), *attributes)


def repair_footprints(layer: DataFrame) -> DataFrame:
    """The layer with ``repaired`` telling which rows were rebuilt; in one pass, no join."""
    return S.repair(layer)


def clip_by_zones(spark: SparkSession, root: str, zones: int = 120) -> DataFrame:
    """Parcels cut by the footprints of each footprint id range: one piece per parcel and range."""
    parcels = _layer(spark, root, "parcels", "fid", "geometry", "lot_number", "zoning")
    fp = _layer(spark, root, "footprints", "fid", "geometry")
    return cut_by_zones(parcels, fp, zones)


def cut_by_zones(parcels: DataFrame, footprints: DataFrame, zones: int) -> DataFrame:
    """Per parcel and footprint range: the parcel intersected with the union of that range's footprints.

    Grouped by (parcel, range), so each group holds only the footprints of one
    range whose boxes meet the parcel.
    """
    zone_of = L.split_layer(footprints.select("fid"), zones)
    fz = footprints.join(zone_of, "fid")
    bp, bf = S.with_bounds(parcels), S.with_bounds(fz.select("fid", "geometry", "zone"))
    cell = S.choose_cell_size(footprints)
    pairs = S.candidate_pairs(bp.select("fid", "geometry", "xmin", "ymin", "xmax", "ymax"), bf, cell)
    groups = pairs.repartition(python_partitions(parcels.sparkSession), "a_fid", "b_zone").groupBy(
        "a_fid", F.col("b_zone").alias("zone")).agg(
        F.first("a_geometry").alias("g"), F.collect_list("b_geometry").alias("clips"))
    cut = groups.select(F.col("a_fid").alias("fid"), "zone", S.overlay_udf(F.col("g"), F.col("clips")).alias("r"))
    cut = cut.where(F.col("r.area") > 0).select("fid", "zone", F.col("r.geometry").alias("geometry"),
                                                 F.col("r.area").alias("area"))
    attrs = [c for c in parcels.columns if c != "geometry"]
    return parcels.select(*attrs).join(cut, "fid")


# --- city cleaning ---------------------------------------------------------

FOOTPRINT_ATTRIBUTES = ["CODE_POSTA", "function", "NBR_ETAGE", "height", "total_area", "year_of_construction",
                        "address"]
PARCEL_ATTRIBUTES = ["lot_number", "assessed_value", "zoning"]
LAND_USE_ATTRIBUTES = ["land_use", "use_code"]
DISTRICT_ZONE = 4


def _materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate layer below the shared work folder and read it back, cutting the lineage."""
    path = run_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def _repair_land_use(land_use: DataFrame) -> DataFrame:
    return S.repair(land_use).drop("repaired")


def _least_match(shapes: DataFrame, layer: DataFrame, attributes: list[str], prefix: str) -> DataFrame:
    """Per piece that meets some feature of ``layer``, the one with the least id and its attributes."""
    least = S.intersecting_pairs(shapes, layer.select("fid", "geometry")).groupBy("a_fid").agg(F.min("b_fid").alias("fid"))
    features = layer.select("fid", *attributes).dropDuplicates(["fid"])
    return least.join(features, "fid").select(F.col("a_fid").alias("piece_id"), F.col("fid").alias(f"{prefix}fid"), *attributes)


def _first_of_each_shape(pieces: DataFrame) -> DataFrame:
    """One piece per distinct geometry, the least (parcel, zone)."""
    canon = pieces.withColumn("_canon", G.canonical_geometry("geometry"))
    # Sorting by a hash first spares most comparisons of whole geometries.
    return canon.groupBy(F.xxhash64("_canon").alias("_hash"), "_canon").agg(
        F.min_by(F.struct(*pieces.columns), F.struct("fid", "zone")).alias("r")).select("r.*")


def clean_layers(footprints: DataFrame, parcels: DataFrame, land_use: DataFrame, boundary: DataFrame,
                 zones: int = 120, clip_all: bool = False, min_area: float = L.MIN_AREA) -> DataFrame:
    """The clean building layer from raw footprints, parcels, land use and a boundary.

    Stages: repair footprints; repair land use and clip it to the boundary (with
    ``clip_all`` footprints and parcels too); split footprints into ``zones`` id
    ranges and cut parcels by each range's footprints; keep one piece per distinct
    geometry, the least (parcel, zone) winning; attach to each piece the attributes
    of the footprint and the land-use zone with the least ids among those it meets
    (pieces meeting none kept); explode parts; drop parts under ``min_area``.  Each
    stage's output is written once, so later stages and their size probes read it
    instead of recomputing it.
    """
    fp = _materialize(repair_footprints(footprints.select("fid", "geometry", *FOOTPRINT_ATTRIBUTES)),
                      "clean_footprints")
    lu = S.clip_layer(_repair_land_use(land_use.select("fid", "geometry", *LAND_USE_ATTRIBUTES)), boundary)
    lu = _materialize(lu.drop("area"), "clean_land_use")
    pa = parcels.select("fid", "geometry", *PARCEL_ATTRIBUTES)
    if clip_all:
        fp = _materialize(S.clip_layer(fp, boundary).drop("area"), "clip_footprints")
        pa = _materialize(S.clip_layer(pa, boundary).drop("area"), "clip_parcels")
    pieces = cut_by_zones(pa, fp.select("fid", "geometry"), zones).withColumn(
        "piece_id", F.col("fid") * F.lit(zones) + F.col("zone"))
    pieces = _materialize(_first_of_each_shape(pieces), "clean_pieces")
    shapes = pieces.select(F.col("piece_id").alias("fid"), "geometry")
    by_fp = _least_match(shapes, fp, FOOTPRINT_ATTRIBUTES, "footprint_")
    by_lu = _least_match(shapes, lu, LAND_USE_ATTRIBUTES, "land_use_")
    rows = pieces.drop("area").join(by_fp, "piece_id", "left").join(by_lu, "piece_id", "left")
    parts = L.explode_parts(rows).withColumnRenamed("fid", "parcel_fid")
    with_area = parts.select("*", F.inline(F.array(F.struct(S.area_udf("geometry").alias("area")))))
    out = L.delete_where(with_area, F.col("area") < F.lit(float(min_area)))
    return out.select("parcel_fid", "zone", "part_index", "footprint_fid", "land_use_fid", *PARCEL_ATTRIBUTES,
                      *FOOTPRINT_ATTRIBUTES, *LAND_USE_ATTRIBUTES, "geometry", "area")


def clean_city(spark: SparkSession, root: str, zones: int = 120) -> DataFrame:
    """Clean building layer of the whole city: land use clipped to the city boundary, 120 footprint ranges."""
    return clean_layers(read_table(spark, root, "footprints"), read_table(spark, root, "parcels"),
                        read_table(spark, root, "land_use"), city_boundary(spark, root), zones)


def clean_district(spark: SparkSession, root: str, zone_id: int = DISTRICT_ZONE) -> DataFrame:
    """Clean building layer of one district: every layer first clipped to its boundary, one footprint range."""
    return clean_layers(read_table(spark, root, "footprints"), read_table(spark, root, "parcels"),
                        read_table(spark, root, "land_use"), city_boundary(spark, root, zone_id), 1, clip_all=True)

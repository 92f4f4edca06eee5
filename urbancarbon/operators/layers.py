"""Polygon layer operators: lookups, edits, counts, splitting and per-feature geometry.

A layer is a DataFrame with a ``fid`` key, a ``geometry`` column and attributes.
Operators never change their input; each returns a new DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from ..functions.periods import construction_period
from ..functions.text import numeric_text
from ..session import shared_dir

MIN_AREA = 15.0
#: So many ids at most go to every task, so that the layer they are looked up in stays where it is.
FEW_IDS = 1 << 20


# --- lookups and edits -----------------------------------------------------


def _near_features(ids: DataFrame, layer: DataFrame) -> DataFrame:
    """The ids in those stretches of numbers that hold features of the layer.

    The range of its ``fid`` is divided into about ``FEW_IDS`` equal stretches at most, so their list stays small.
    """
    fid = F.col("fid").cast("double")
    span = layer.agg(F.coalesce(F.max(fid) - F.min(fid), F.lit(0.0))).first()[0]
    stretch = F.floor(fid / F.lit(span / FEW_IDS + 1)).alias("stretch")
    return ids.select("fid", stretch).join(F.broadcast(layer.select(stretch).distinct()), "stretch", "left_semi").select("fid")


def _id_set(ids: DataFrame, id_col: str, layer: DataFrame) -> DataFrame:
    """The ids as ``fid``, for a join that moves the layer only when there are very many near its features."""
    ids = ids.select(F.col(id_col).alias("fid"))

    def few() -> bool:
        return ids.limit(FEW_IDS + 1).count() <= FEW_IDS

    if few():
        return F.broadcast(ids)
    if layer.isStreaming or not all(isinstance(df.schema["fid"].dataType, T.IntegralType) for df in (ids, layer)):
        return ids
    ids = _near_features(ids, layer)
    return F.broadcast(ids) if few() else ids


def lookup_by_id(layer: DataFrame, ids: DataFrame, field: str = "address", id_col: str = "fid") -> DataFrame:
    """``fid`` and one field of the features whose ids are in ``ids``; unknown ids give nothing."""
    return layer.join(_id_set(ids, id_col, layer), "fid", "left_semi").select("fid", field)


def select_values(layer: DataFrame, field: str, value, required_field: str = "address") -> DataFrame:
    """``fid`` and ``required_field`` of every feature whose ``field`` equals ``value``; repeats stay."""
    return layer.where(F.col(field) == F.lit(value)).select("fid", required_field)


def first_value(layer: DataFrame, field: str, value, required_field: str = "address") -> DataFrame:
    """The matching feature with the least fid, or no row."""
    return select_values(layer, field, value, required_field).orderBy("fid").limit(1)


def delete_by_id(layer: DataFrame, ids: DataFrame, id_col: str = "fid") -> DataFrame:
    """The layer without the features whose ids are in ``ids``; unknown ids are ignored."""
    return layer.join(_id_set(ids, id_col, layer), "fid", "left_anti")


def delete_where(layer: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; an unknown (NULL) comparison keeps the row."""
    return layer.where(~F.coalesce(condition, F.lit(False)))


def add_field(layer: DataFrame, name: str) -> DataFrame:
    """Add an empty double column, refusing a name that clashes without regard to case."""
    if name.lower() in (c.lower() for c in layer.columns):
        raise ValueError(f"field {name!r} already exists")
    return layer.withColumn(name, F.lit(None).cast("double"))


def drop_field(layer: DataFrame, name: str) -> DataFrame:
    return layer.drop(name)


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Per layer: all rows and rows whose geometry is NULL or has no part."""
    out = None
    for name, df in layers.items():
        one = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(G.is_empty("geometry")).alias("n_null_geometry"))
        one = one.select(F.lit(name).alias("layer"), "n", "n_null_geometry")
        out = one if out is None else out.unionByName(one)
    return out


def merge_layers(layers: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """UNION ALL of layers matched by column name, tagged with ``layer``; absent columns are NULL."""
    out = None
    for name, df in layers.items():
        tagged = df.select(F.lit(name).alias("layer"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out if columns is None else out.select(*columns)


def split_layer(layer: DataFrame, n: int = 120, partitions: int | None = None) -> DataFrame:
    """Assign each feature to one of ``n`` id ranges by its position in fid order.

    With ``k = count div (n - 1)``, range ``p < n - 1`` takes positions
    ``[p k, (p + 1) k)`` and the last range the rest; with ``k = 0`` everything
    goes to the last range.  Positions come from a range-partitioned, checkpointed
    copy of the ids: per-partition counts give each partition's offset, so no
    single task ever sorts the whole layer.
    """
    spark = layer.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = (layer.select("fid").repartitionByRange(parts, "fid")
           .withColumn("pid", F.spark_partition_id()).checkpoint())
    counts = ids.groupBy("pid").agg(F.count(F.lit(1)).alias("c"))
    # One row per Spark partition: the running offset and the total count.
    offsets = counts.select(
        "pid",
        F.coalesce(F.sum("c").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        F.sum("c").over(Window.partitionBy()).alias("total"),
    )
    local = F.row_number().over(Window.partitionBy("pid").orderBy("fid")) - 1
    ranked = ids.select("fid", "pid", local.alias("local")).join(F.broadcast(offsets), "pid")
    k = F.floor(F.col("total") / F.lit(max(n - 1, 1))) if n > 1 else F.lit(0)
    r = F.col("offset") + F.col("local")
    zone = F.when(k > 0, F.least(F.floor(r / k), F.lit(n - 1))).otherwise(F.lit(n - 1))
    return ranked.select("fid", zone.cast("int").alias("zone"))


# --- per-feature geometry --------------------------------------------------


def with_area(layer: DataFrame, name: str = "area") -> DataFrame:
    """Add the planar area (holes subtracted) as ``name``."""
    return layer.withColumn(name, G.area("geometry"))


def drop_small(layer: DataFrame, min_area: float = MIN_AREA, area_col: str = "area") -> DataFrame:
    """Remove features whose area is below ``min_area``; exactly ``min_area`` and NULL areas stay."""
    if area_col not in layer.columns:
        layer = with_area(layer, area_col)
    return delete_where(layer, F.col(area_col) < F.lit(float(min_area)))


def explode_parts(layer: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per polygon part with ``part_index`` from 0; empty geometry gives one NULL row."""
    keep = [c for c in (keep if keep is not None else layer.columns) if c not in ("fid", "geometry")]
    exploded = layer.select("fid", F.posexplode_outer("geometry").alias("part_index", "part"), *keep)
    return exploded.select(
        "fid", F.coalesce(F.col("part_index"), F.lit(0)).cast("int").alias("part_index"),
        F.when(F.col("part").isNotNull(), F.array(F.col("part"))).alias("geometry"), *keep)


def tile_layer(layer: DataFrame, cell_size: float = 250.0) -> DataFrame:
    """Tag each feature with its bounds and every grid cell its bounds cover."""
    b = G.bounds("geometry")
    with_bounds = layer.where(~G.is_empty("geometry")).select("fid", *(v.alias(k) for k, v in b.items()))
    return with_bounds.select(
        "fid",
        F.explode(G.cell_range(F.col("xmin"), F.col("xmax"), cell_size)).alias("cell_x"),
        "xmin", "ymin", "xmax", "ymax",
    ).select("fid", "cell_x", F.explode(G.cell_range(F.col("ymin"), F.col("ymax"), cell_size)).alias("cell_y"),
             "xmin", "ymin", "xmax", "ymax")


def needs_repair(geometry: str = "geometry") -> Column:
    """A non-empty geometry that breaks at least one polygon rule."""
    return G.breaks_a_rule(geometry)


def invalid_geometry_report(layer: DataFrame) -> DataFrame:
    """Per feature, the ways its stored geometry breaks polygon rules."""
    out = layer.select("fid", G.is_empty("geometry").alias("null_geometry"), G.ring_flags("geometry"))
    valid = ~(F.col("null_geometry") | F.col("unclosed") | F.col("repeated_points") | F.col("short_ring")
              | F.col("self_crossing"))
    return out.withColumn("valid", valid)


def extrude_footprints(layer: DataFrame, height: str = "height") -> DataFrame:
    """Ground, roof and wall areas from each footprint and its height (numeric text, above 0).

    Every edge of every ring (read as closed, zero-length edges left out) is one
    wall of edge length x height; shared walls are not deducted.
    """
    h = numeric_text(height)
    lengths = G.edge_lengths("geometry")
    base = layer.select("fid", h.alias("height"), G.area("geometry").alias("a"), lengths.alias("lengths"),
                        G.is_empty("geometry").alias("empty"))
    base = base.where(~F.col("empty") & (F.col("height") > 0))
    return base.select(
        "fid", "height", F.col("a").alias("ground_area"), F.col("a").alias("roof_area"),
        F.size("lengths").cast("bigint").alias("n_walls"),
        F.aggregate("lengths", F.lit(0.0), lambda acc, x: acc + x * F.col("height")).alias("wall_area"),
    )


# --- duplicates ------------------------------------------------------------


def dedupe_geometries(layer: DataFrame, keep_columns: bool = True) -> DataFrame:
    """One feature per class of equal geometries (the least fid), plus every empty geometry.

    Equality is on the canonical form of ``canonical_geometry``.  The grouping is
    a plain aggregate with map-side combining, so a class holding a large share of
    the rows sends one partial row per partition.
    """
    empty = G.is_empty("geometry")
    classes = (layer.where(~empty).select("fid", G.canonical_geometry("geometry").alias("canon")).groupBy("canon")
               .agg(F.min("fid").alias("fid"), F.count(F.lit(1)).alias("n_equal"))
               .select("fid", "n_equal"))
    empties = layer.where(empty).select("fid", F.lit(1).cast("bigint").alias("n_equal"))
    kept = classes.unionByName(empties)
    if not keep_columns:
        return kept
    return layer.join(kept, "fid")


def duplicate_groups(layer: DataFrame, attributes: list[str]) -> DataFrame:
    """Classes of at least two equal non-empty geometries with their member ids.

    ``same_attributes`` is true when all members agree on ``attributes``, NULL
    equal to NULL: the least and greatest attribute tuples of the class are equal.
    """
    attrs = F.struct(*attributes)
    canon = layer.where(~G.is_empty("geometry")).select("fid", G.canonical_geometry("geometry").alias("canon"), attrs.alias("attrs"))
    groups = canon.groupBy("canon").agg(
        F.min("fid").alias("keep_fid"), F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("fid")).alias("fids"),
        F.min("attrs").alias("lo"), F.max("attrs").alias("hi"))
    return groups.where(F.col("n") >= 2).select("keep_fid", "n", "fids",
                                                F.col("lo").eqNullSafe(F.col("hi")).alias("same_attributes"))


# --- construction periods and stock ----------------------------------------


def with_construction_period(layer: DataFrame, year: str = "year_of_construction") -> DataFrame:
    return layer.withColumn("period", construction_period(year))


def stock_by_period_and_use(layer: DataFrame, area: str = "total_area", floors: str = "NBR_ETAGE") -> DataFrame:
    """Footprints and declared floor area per construction period and use label."""
    x = numeric_text(area) * numeric_text(floors)
    return (layer.select(construction_period("year_of_construction").alias("period"), "function", x.alias("x"))
            .groupBy("period", "function")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("x"), F.lit(0.0)).alias("floor_area")))

"""Emissions and materials of a whole building stock, from its footprint layer and the catalogues.

``stock_buildings`` picks the buildings, ``assess_stock`` works out six emission
figures for each (or says why it can't), and the two summaries read that table:
``emissions_by_prefix`` per postal prefix, ``stock_materials`` per material and
glazing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.emissions import eol_terms
from ..functions.text import numeric_text, postal_prefix
from . import assessment as A
from . import catalogue as K
from . import layers as L
from . import spatial as S

AREA_DIGITS = 6


def stock_buildings(footprints: DataFrame, min_area: float = L.MIN_AREA) -> DataFrame:
    """One footprint per distinct geometry (the least fid), made valid; those under ``min_area`` are left out.

    Equality is judged on the stored geometries.  Only ids pass through that
    grouping; the layer is repaired beside it and the two meet by id.
    """
    located = footprints.where(~G.is_empty("geometry"))
    kept = L.dedupe_geometries(located.select("fid", "geometry"), keep_columns=False).select("fid")
    valid = S.repair(located, measured=True)
    large = valid.where(F.round("area", AREA_DIGITS) >= F.lit(float(min_area))).select(*footprints.columns)
    return large.join(kept, "fid", "left_semi")


def assess_stock(buildings: DataFrame, use_mapping: DataFrame, archetypes: DataFrame, opening_ratios: DataFrame,
                 constructions: DataFrame, materials: DataFrame, glazing: DataFrame,
                 params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """Six emission figures per building of a layer in metres, with its postal prefix ``code``.

    ``reason`` is ``height`` where the height isn't a number above 0, else the first
    failed catalogue lookup; the figures are then NULL.
    """
    b = buildings.select("fid", postal_prefix("CODE_POSTA").alias("code"), "function", "year_of_construction",
                         numeric_text("height").alias("height"), "geometry")
    shapes = A.with_shape(b, F.col("geometry")).drop("geometry")
    out = A.assess_shapes(shapes, use_mapping, archetypes, constructions, materials, glazing, params, opening_ratios)
    no_height = ~F.coalesce(F.col("height") > 0, F.lit(False))
    return out.withColumns({
        "reason": F.when(no_height, F.lit("height")).otherwise(F.col("reason")),
        **{m: F.when(~no_height, F.col(m)) for m in A.METRICS},
    })


def emissions_by_prefix(assessed: DataFrame) -> DataFrame:
    """Per postal prefix: its buildings, how many were assessed, and the sums of their six figures."""
    return assessed.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.count_if(F.col("reason").isNull()).alias("n_assessed"),
        *(F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in A.METRICS))


def stock_materials(assessed: DataFrame, constructions: DataFrame, materials: DataFrame, glazing: DataFrame,
                    params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """Per material of an opaque surface and per glazing: buildings holding it, workload and emissions.

    Buildings are first summed by the constructions and glazings they use.  Those
    builds are as few as the catalogue's archetypes, so layers are joined to them and
    never to single buildings, and a building with one material in several surfaces
    still counts once.
    """
    window = F.when(F.col("wall_openings") > 0, F.concat(F.lit("Window_"), F.col("wall_code")))
    roof_window = F.when(F.col("roof_openings") > 0, F.concat("roof_opening_type", F.lit("_"), "wall_code"))
    builds = assessed.where(F.col("reason").isNull()).groupBy(
        F.struct("wall_code", "roof_code", "ground_code", window.alias("window"), roof_window.alias("roof_window")
                 ).alias("build")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("wall_area") - F.col("wall_openings")).alias("wall"), F.sum("wall_openings").alias("wall_glazed"),
        F.sum(F.col("roof_area") - F.col("roof_openings")).alias("roof"), F.sum("roof_openings").alias("roof_glazed"),
        F.sum("ground_area").alias("ground"))

    def surface(kind: str, code: str, opaque: str, glazed, key):
        return F.struct(F.lit(kind).alias("type"), F.col(f"build.{code}").alias("code"), F.col(opaque).alias("opaque"),
                        glazed.alias("glazed"), key.alias("glazing_key"))

    surfaces = builds.select("build", "n", F.inline(F.array(
        surface(A.WALL, "wall_code", "wall", F.col("wall_glazed"), F.col("build.window")),
        surface(A.ROOF, "roof_code", "roof", F.col("roof_glazed"), F.col("build.roof_window")),
        surface(A.GROUND, "ground_code", "ground", F.lit(0.0), F.lit(None).cast("string")))))

    layers = surfaces.join(K.construction_layers(constructions, materials), ["code", "type"]).select(
        "build", "n", F.lit("layer").alias("kind"), F.col("material_name").alias("item"),
        (F.col("opaque") * F.col("thickness") * F.col("density")).alias("workload"),
        (F.col("opaque") * F.col("embodied_per_m2")).alias("embodied"), *K.RATIOS)
    thickness = K.envelope_factors(constructions, materials, params.eol).select("code", "type", "thickness")
    openings = surfaces.join(thickness, ["code", "type"]).join(glazing.drop("type"), "glazing_key").select(
        "build", "n", F.lit("opening").alias("kind"), F.col("glazing_key").alias("item"),
        (F.col("glazed") * F.col("thickness") * F.lit(float(params.glass_density))).alias("workload"),
        (F.col("glazed") * F.col("embodied_carbon")).alias("embodied"), *K.RATIOS)

    end_of_life = eol_terms("workload", *K.RATIOS, factors=params.eol)["total"]
    per_build = layers.unionByName(openings).groupBy("kind", "item", "build").agg(
        F.first("n").alias("n"), F.sum("workload").alias("workload"), F.sum("embodied").alias("embodied"),
        F.sum(end_of_life).alias("end_of_life"))
    return per_build.groupBy("kind", "item").agg(
        F.sum("n").alias("n_buildings"), F.sum("workload").alias("workload"), F.sum("embodied").alias("embodied"),
        F.sum("end_of_life").alias("end_of_life"))

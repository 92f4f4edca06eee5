"""Construction catalogues: archetypes, constructions, materials and glazing.

Catalogues are small tables next to the building data.  Joins against them are
left to Catalyst, which broadcasts a side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks at run time)
and falls back to a shuffle join otherwise, so a large catalogue still works.
"First match" lookups are ``min_by`` over the catalogue's own position column,
so repeated keys resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.emissions import DEFAULT_EOL, GLASS_DENSITY, EndOfLifeFactors, eol_terms

WALL = "OutdoorsWall"
OPENING_TYPES = ("Window", "Skylight")
RATIOS = ("recycling_ratio", "onsite_recycling_ratio", "company_recycling_ratio", "landfilling_ratio")


def archetype_constructions(archetypes: DataFrame) -> DataFrame:
    """One row per archetype and surface type with its construction code."""
    return archetypes.select(
        "archetype_pos", "function", "period_of_construction", "climate_zone",
        F.explode("constructions").alias("surface_type", "entry"),
    ).select("archetype_pos", "function", "period_of_construction", "climate_zone", "surface_type",
             F.col("entry.opaque_surface_name").alias("code"))


def match_archetype(archetypes: DataFrame, surface_type: str = WALL) -> DataFrame:
    """First archetype per (function, period, zone) and its construction code for ``surface_type``."""
    code = F.col("constructions").getItem(surface_type).getField("opaque_surface_name")
    return archetypes.groupBy("function", "period_of_construction", "climate_zone").agg(
        F.min("archetype_pos").alias("first_pos"),
        F.min_by(F.struct(code.alias("c")), F.col("archetype_pos")).getField("c").alias("wall_code"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def first_constructions(constructions: DataFrame) -> DataFrame:
    """The construction with the least position for each (code, type)."""
    return constructions.groupBy("code", "type").agg(
        F.min_by(F.struct("construction_pos", "layers"), F.col("construction_pos")).alias("c")
    ).select("code", "type", F.col("c.construction_pos").alias("construction_pos"), F.col("c.layers").alias("layers"))


def construction_layers(constructions: DataFrame, materials: DataFrame) -> DataFrame:
    """Massive layers of each construction with material properties and embodied carbon per m2.

    Layers whose material is massless are skipped before anything else; layers
    naming an unknown material stay, flagged ``known = false``.
    """
    layers = first_constructions(constructions).select(
        "code", "type", F.explode("layers").alias("material_name", "thickness"))
    mats = materials.select("material_name", "no_mass", "density", "embodied_carbon",
                            *RATIOS, F.lit(True).alias("known"))
    joined = layers.join(mats, "material_name", "left").where(~F.coalesce(F.col("no_mass"), F.lit(False)))
    return joined.select(
        "code", "type", "material_name",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "thickness", "density", "embodied_carbon",
        (F.col("embodied_carbon") * F.col("thickness") * F.col("density")).alias("embodied_per_m2"),
        *RATIOS,
    )


def _layer_eol(m: Column, factors: EndOfLifeFactors) -> Column:
    return eol_terms(m, *RATIOS, factors=factors)["total"]


def envelope_factors(constructions: DataFrame, materials: DataFrame,
                     factors: EndOfLifeFactors = DEFAULT_EOL) -> DataFrame:
    """Per (code, type): massive thickness and emissions per m2 of opaque surface.

    ``complete`` is false when a layer's material is unknown or a needed value is
    NULL; both sums are then NULL.  A construction with no massive layer gives zeros.
    """
    layers = construction_layers(constructions, materials)
    m = F.col("thickness") * F.col("density")
    needed = [F.col(c).isNotNull() for c in ("thickness", "density", "embodied_carbon", *RATIOS)]
    ok = F.col("known")
    for c in needed:
        ok = ok & c
    per_layer = layers.select(
        "code", "type", "thickness", ok.alias("ok"),
        (F.col("embodied_carbon") * m).alias("embodied"), _layer_eol(m, factors).alias("eol"))
    sums = per_layer.groupBy("code", "type").agg(
        F.sum("thickness").alias("thickness"),
        F.sum("embodied").alias("embodied"),
        F.sum("eol").alias("eol"),
        F.bool_and("ok").alias("complete"),
    )
    base = first_constructions(constructions).select("code", "type")
    complete = F.coalesce(F.col("complete"), F.lit(True))
    return base.join(sums, ["code", "type"], "left").select(
        "code", "type",
        F.coalesce(F.col("thickness"), F.lit(0.0)).alias("thickness"),
        F.when(complete, F.coalesce(F.col("embodied"), F.lit(0.0))).alias("embodied_per_m2"),
        F.when(complete, F.coalesce(F.col("eol"), F.lit(0.0))).alias("eol_per_m2"),
        complete.alias("complete"),
    )


def opening_factors(constructions: DataFrame, materials: DataFrame, glazing: DataFrame,
                    glass_density: float = GLASS_DENSITY, factors: EndOfLifeFactors = DEFAULT_EOL) -> DataFrame:
    """Per wall construction and opening type: emissions per m2 of glazed opening.

    The glazing row is ``<opening type>_<wall code>``; the glass workload per m2 is
    the wall's massive thickness times the glass density.
    """
    walls = envelope_factors(constructions.where(F.col("type") == WALL), materials, factors)
    pairs = walls.select("code", F.col("thickness").alias("wall_thickness"),
                         F.explode(F.array(*(F.lit(t) for t in OPENING_TYPES))).alias("opening_type"))
    g = glazing.select("glazing_key", "embodied_carbon", *RATIOS, F.lit(True).alias("found"))
    joined = pairs.join(g, F.concat(F.col("opening_type"), F.lit("_"), F.col("code")) == F.col("glazing_key"), "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    m = F.col("wall_thickness") * F.lit(float(glass_density))
    return joined.select(
        "code", "opening_type", found.alias("found"), "wall_thickness",
        F.when(found, F.col("embodied_carbon")).alias("embodied_per_m2"),
        F.when(found, _layer_eol(m, factors)).alias("eol_per_m2"),
    )


def material_eol_factors(materials: DataFrame, factors: EndOfLifeFactors = DEFAULT_EOL) -> DataFrame:
    """End-of-life emissions per unit of workload for each massive material."""
    t = eol_terms(F.lit(1.0), *RATIOS, factors=factors)
    return materials.where(~F.col("no_mass")).select(
        "material_name", *(t[k].alias(k) for k in ("demolition", "onsite", "company", "landfill", "total")))


def split_glazing_key(key: Column) -> tuple[Column, Column]:
    """Surface type (up to the first underscore) and construction code (the rest, or NULL)."""
    pos = F.locate("_", key)
    return F.substring_index(key, "_", 1), F.when(pos > 0, key.substr(pos + 1, F.length(key)))


def glazing_keys(glazing: DataFrame) -> DataFrame:
    """Glazing keys split into type and code, checked against the row's own fields."""
    key_type, key_code = split_glazing_key(F.col("glazing_key"))
    g = glazing.select("glazing_key", "type", "period_of_construction", "climate_zone",
                       key_type.alias("key_type"), key_code.alias("key_code"))
    expected = F.concat(F.col("period_of_construction"), F.lit("_"), F.col("climate_zone"))
    consistent = F.coalesce((F.col("key_type") == F.col("type")) & (F.col("key_code") == expected), F.lit(False))
    return g.select("glazing_key", "key_type", "key_code", consistent.alias("consistent"))


def catalogue_gaps(archetypes: DataFrame, constructions: DataFrame, materials: DataFrame,
                   glazing: DataFrame) -> DataFrame:
    """Broken references inside the catalogues, one row per (kind, item) with its occurrences."""
    entries = archetype_constructions(archetypes).where(F.col("code").isNotNull())
    known = constructions.select(F.col("code"), F.col("type").alias("surface_type")).distinct()
    missing_constructions = (
        entries.join(known, ["code", "surface_type"], "left_anti")
        .groupBy(F.concat(F.col("surface_type"), F.lit("|"), F.col("code")).alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("construction").alias("kind"), "item", "n")
    )
    layer_names = constructions.select(F.explode(F.map_keys("layers")).alias("material_name"))
    missing_materials = (
        layer_names.join(materials.select("material_name"), "material_name", "left_anti")
        .groupBy(F.col("material_name").alias("item")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("material").alias("kind"), "item", "n")
    )
    walls = constructions.where(F.col("type") == WALL).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    gaps = [missing_constructions, missing_materials]
    for opening in OPENING_TYPES:
        keys = glazing.select(F.col("glazing_key"))
        miss = walls.join(keys, F.concat(F.lit(opening + "_"), F.col("code")) == F.col("glazing_key"), "left_anti")
        gaps.append(miss.select(F.lit(opening.lower()).alias("kind"), F.col("code").alias("item"), "n"))
    out = gaps[0]
    for g in gaps[1:]:
        out = out.unionByName(g)
    return out


def use_mappings(use_mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two label dictionaries: city or request use to generic use, generic use to catalogue function."""
    def one(name: str, src: str, dst: str) -> DataFrame:
        return (use_mapping.where(F.col("mapping") == name)
                .groupBy(F.col("from_label").alias(src)).agg(F.min("to_label").alias(dst)))
    return one("use_to_hub", "function", "hub_function"), one("hub_to_catalogue", "hub_function", "catalogue_function")


def map_functions(df: DataFrame, use_mapping: DataFrame, function_col: str = "function") -> DataFrame:
    """Add ``hub_function`` and ``catalogue_function``; exact, case-sensitive matches, NULL on a miss."""
    to_hub, to_catalogue = use_mappings(use_mapping)
    to_hub = to_hub.withColumnRenamed("function", "_label")
    out = df.join(to_hub, df[function_col] == to_hub["_label"], "left").drop("_label")
    return out.join(to_catalogue, "hub_function", "left")


def map_function(footprints: DataFrame, use_mapping: DataFrame) -> DataFrame:
    """Each distinct footprint use label, its count and its generic and catalogue functions."""
    labels = footprints.groupBy("function").agg(F.count(F.lit(1)).alias("n_footprints"))
    return map_functions(labels, use_mapping).select("function", "n_footprints", "hub_function",
                                                     "catalogue_function")

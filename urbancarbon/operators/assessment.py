"""Embodied and end-of-life emissions of request buildings.

The building model
------------------
A request building is a lon/lat polygon with a height.  It is projected to a
local plane in metres around its first point (an equirectangular projection,
accurate for building-sized shapes) and turned into three surfaces:

* walls: every edge of every ring, ``edge length x height``; shared walls are not
  deducted;
* roof and ground: each with the footprint area, holes subtracted.

Each surface takes the construction that the building's archetype names for its
type (``OutdoorsWall``, ``OutdoorsRoofCeiling``, ``GroundFloor``).  A share of
the wall and roof area is glazed (``window_ratios``); the rest is opaque.

Emissions follow the catalogue formulas.  Per massive layer of an opaque
surface: embodied ``carbon x thickness x opaque area x density`` and an
end-of-life split of the workload ``opaque area x thickness x density``.  Per
opening: embodied ``glazing carbon x opening area`` and an end-of-life split of
``opening area x host thickness x glass density``.  Openings are windows, or
skylights on the roof of a building from 2020 on, and the glazing row is looked
up under the building's wall construction code.  Because every formula is linear
in area, the catalogues are first reduced to amounts per square metre
(``envelope_factors``) and each building then needs only a few joins against
small tables and column arithmetic: no shuffle on the building rows, no Python.

A lookup that fails (unmapped use, year outside every period, no archetype, a
missing construction, material or glazing row) leaves the six figures NULL and
names the first failure in ``reason``; ``on_missing='raise'`` fails the job instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.emissions import DEFAULT_EOL, GLASS_DENSITY, EndOfLifeFactors, eol_terms, opening_type
from ..functions.periods import construction_period
from . import catalogue as K

# Metres per degree of latitude on a sphere of the mean Earth radius.
METRES_PER_DEGREE = 6371008.8 * math.pi / 180.0
DEFAULT_CLIMATE_ZONE = "6"
WALL, ROOF, GROUND = "OutdoorsWall", "OutdoorsRoofCeiling", "GroundFloor"

# The six figures of a building, in the order results are reported.
METRICS = [
    "opening_embodied_emissions",
    "envelope_embodied_emissions",
    "component_embodied_emissions",
    "opening_end_of_life_emissions",
    "envelope_end_of_life_emissions",
    "component_end_of_life_emissions",
]


@dataclass(frozen=True)
class WindowRatios:
    """Glazed share of the gross wall and roof areas."""
    wall: float = 0.3
    roof: float = 0.05


@dataclass(frozen=True)
class AssessmentParameters:
    climate_zone: str = DEFAULT_CLIMATE_ZONE
    window_ratios: WindowRatios = WindowRatios()
    glass_density: float = GLASS_DENSITY
    eol: EndOfLifeFactors = DEFAULT_EOL
    on_missing: str = "flag"


DEFAULT_PARAMETERS = AssessmentParameters()


def project_local(coordinates: Column) -> Column:
    """Rings of lon/lat points to metres east and north of the first point."""
    first = G.at(G.at(coordinates, 0), 0)
    lon0, lat0 = G.px(first), G.py(first)
    kx = F.lit(METRES_PER_DEGREE) * F.cos(F.radians(lat0))
    ky = F.lit(METRES_PER_DEGREE)
    return F.transform(coordinates, lambda ring: F.transform(
        ring, lambda p: F.array((G.px(p) - lon0) * kx, (G.py(p) - lat0) * ky)))


def with_shape(buildings: DataFrame, geometry: Column) -> DataFrame:
    """Footprint area and wall length (perimeter of every ring) of a multipolygon in metres."""
    return buildings.withColumn("_shape", geometry).withColumn(
        "footprint_area", F.coalesce(G.area("_shape"), F.lit(0.0))).withColumn(
        "perimeter", F.aggregate(G.edge_lengths("_shape"), F.lit(0.0), lambda a, x: a + x)).drop("_shape")


def building_shapes(features: DataFrame, lonlat: bool = True) -> DataFrame:
    """Footprint area and wall length of each building's ``coordinates``, projected when they are lon/lat."""
    rings = project_local(F.col("coordinates")) if lonlat else F.col("coordinates")
    return with_shape(features, F.array(rings))


def first_archetypes(archetypes: DataFrame) -> DataFrame:
    """The archetype with the least position per (function, period, climate zone)."""
    return archetypes.groupBy("function", "period_of_construction", "climate_zone").agg(
        F.min("archetype_pos").alias("archetype_pos"),
        F.min_by("constructions", "archetype_pos").alias("constructions"))


def _code(surface: str) -> Column:
    return F.col("constructions").getItem(surface).getField("opaque_surface_name")


def request_archetypes(features: DataFrame, use_mapping: DataFrame, archetypes: DataFrame,
                       climate_zone: str = DEFAULT_CLIMATE_ZONE) -> DataFrame:
    """Catalogue function, construction period and archetype construction codes per building.

    ``reason`` names the first lookup that failed: ``function``, ``period`` or
    ``archetype`` (no archetype, or one without a wall construction).
    """
    mapped = K.map_functions(features, use_mapping).withColumn("period", construction_period("year_of_construction"))
    arche = first_archetypes(archetypes.where(F.col("climate_zone") == F.lit(climate_zone))).select(
        F.col("function").alias("catalogue_function"), F.col("period_of_construction").alias("period"),
        "archetype_pos", "constructions")
    out = mapped.join(arche, ["catalogue_function", "period"], "left").select(
        *features.columns, "catalogue_function", "period", "archetype_pos",
        _code(WALL).alias("wall_code"), _code(ROOF).alias("roof_code"), _code(GROUND).alias("ground_code"))
    reason = (F.when(F.col("catalogue_function").isNull(), F.lit("function"))
              .when(F.col("period").isNull(), F.lit("period"))
              .when(F.col("wall_code").isNull(), F.lit("archetype")))
    return out.withColumn("reason", reason)


def _surface_factors(factors: DataFrame, surface: str, prefix: str) -> DataFrame:
    return factors.where(F.col("type") == surface).select(
        F.col("code").alias(f"{prefix}_code"),
        F.col("thickness").alias(f"{prefix}_thickness"),
        F.col("embodied_per_m2").alias(f"{prefix}_embodied"),
        F.col("eol_per_m2").alias(f"{prefix}_eol"),
        F.col("complete").alias(f"{prefix}_complete"),
    )


def _glazing(glazing: DataFrame, prefix: str) -> DataFrame:
    """Glazing rows under ``prefix``; a row that lacks a needed value is as good as missing."""
    return glazing.dropna(subset=["embodied_carbon", *K.RATIOS]).select(
        F.col("glazing_key").alias(f"{prefix}_key"),
        F.col("embodied_carbon").alias(f"{prefix}_carbon"),
        *(F.col(r).alias(f"{prefix}_{r}") for r in K.RATIOS),
        F.lit(True).alias(f"{prefix}_found"),
    )


def _opening_eol(area: Column, thickness: Column, prefix: str, p: AssessmentParameters) -> Column:
    m = area * thickness * F.lit(float(p.glass_density))
    return eol_terms(m, *(F.col(f"{prefix}_{r}") for r in K.RATIOS), factors=p.eol)["total"]


def assess_buildings(features: DataFrame, use_mapping: DataFrame, archetypes: DataFrame, constructions: DataFrame,
                     materials: DataFrame, glazing: DataFrame, params: AssessmentParameters = DEFAULT_PARAMETERS,
                     lonlat: bool = True) -> DataFrame:
    """Six emission figures per building of ``features`` (one row each, keys kept).

    ``features`` needs ``function``, ``height``, ``year_of_construction`` and
    ``coordinates`` (rings of points).  Output: the input columns, the surface
    areas, ``reason`` and the six figures of ``METRICS``.
    """
    return assess_shapes(building_shapes(features, lonlat), use_mapping, archetypes, constructions, materials,
                         glazing, params)


def assess_shapes(buildings: DataFrame, use_mapping: DataFrame, archetypes: DataFrame, constructions: DataFrame,
                  materials: DataFrame, glazing: DataFrame, params: AssessmentParameters = DEFAULT_PARAMETERS,
                  opening_ratios: DataFrame | None = None) -> DataFrame:
    """As ``assess_buildings``, for buildings whose ``footprint_area`` and ``perimeter`` are known.

    With ``opening_ratios`` each archetype has its own glazed shares of walls and
    roof in place of ``params.window_ratios``; a missing share means no opening.
    """
    b = request_archetypes(buildings, use_mapping, archetypes, params.climate_zone)
    factors = K.envelope_factors(constructions, materials, params.eol)
    for surface, prefix in ((WALL, "wall"), (ROOF, "roof"), (GROUND, "ground")):
        b = b.join(_surface_factors(factors, surface, prefix).withColumnRenamed(f"{prefix}_code", "_c"),
                   F.col(f"{prefix}_code") == F.col("_c"), "left").drop("_c")
    if opening_ratios is None:
        wall_ratio, roof_ratio = F.lit(float(params.window_ratios.wall)), F.lit(float(params.window_ratios.roof))
    else:
        b = b.join(opening_ratios.select("archetype_pos", "window_ratio", "skylight_ratio"), "archetype_pos", "left")
        wall_ratio, roof_ratio = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("window_ratio", "skylight_ratio"))
    h = F.greatest(F.coalesce(F.col("height"), F.lit(0.0)), F.lit(0.0))
    b = b.withColumns({
        "wall_area": F.col("perimeter") * h,
        "roof_area": F.col("footprint_area"),
        "ground_area": F.col("footprint_area"),
    }).withColumns({
        "wall_openings": F.col("wall_area") * wall_ratio,
        "roof_openings": F.col("roof_area") * roof_ratio,
        "roof_opening_type": opening_type("year_of_construction", F.lit("Roof")),
    })
    wall_g, roof_g = _glazing(glazing, "wg"), _glazing(glazing, "rg")
    b = b.join(wall_g, F.concat(F.lit("Window_"), F.col("wall_code")) == F.col("wg_key"), "left")
    b = b.join(roof_g, F.concat(F.col("roof_opening_type"), F.lit("_"), F.col("wall_code")) == F.col("rg_key"),
               "left")

    wall_opaque = F.col("wall_area") - F.col("wall_openings")
    roof_opaque = F.col("roof_area") - F.col("roof_openings")
    needs_roof_glazing = F.col("roof_openings") > 0
    needs_wall_glazing = F.col("wall_openings") > 0
    reason = (F.coalesce(
        F.col("reason"),
        F.when(F.col("wall_thickness").isNull() | F.col("roof_thickness").isNull()
               | F.col("ground_thickness").isNull(), F.lit("construction")),
        F.when(~(F.col("wall_complete") & F.col("roof_complete") & F.col("ground_complete")), F.lit("material")),
        F.when((needs_wall_glazing & F.col("wg_found").isNull()) | (needs_roof_glazing & F.col("rg_found").isNull()),
               F.lit("glazing")),
    ))
    zero = F.lit(0.0)
    opening_embodied = (F.when(needs_wall_glazing, F.col("wall_openings") * F.col("wg_carbon")).otherwise(zero)
                        + F.when(needs_roof_glazing, F.col("roof_openings") * F.col("rg_carbon")).otherwise(zero))
    opening_eol = (F.when(needs_wall_glazing, _opening_eol(F.col("wall_openings"), F.col("wall_thickness"), "wg",
                                                           params)).otherwise(zero)
                   + F.when(needs_roof_glazing, _opening_eol(F.col("roof_openings"), F.col("roof_thickness"), "rg",
                                                             params)).otherwise(zero))
    envelope_embodied = (wall_opaque * F.col("wall_embodied") + roof_opaque * F.col("roof_embodied")
                         + F.col("ground_area") * F.col("ground_embodied"))
    envelope_eol = (wall_opaque * F.col("wall_eol") + roof_opaque * F.col("roof_eol")
                    + F.col("ground_area") * F.col("ground_eol"))
    b = b.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    if params.on_missing == "raise":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("emission lookup failed: "), F.col("reason"))).cast("boolean"))
    figures = {
        "opening_embodied_emissions": opening_embodied,
        "envelope_embodied_emissions": envelope_embodied,
        "opening_end_of_life_emissions": opening_eol,
        "envelope_end_of_life_emissions": envelope_eol,
    }
    b = b.withColumns({k: F.when(ok, v) for k, v in figures.items()})
    b = b.withColumns({
        "component_embodied_emissions": F.col("opening_embodied_emissions") + F.col("envelope_embodied_emissions"),
        "component_end_of_life_emissions": F.col("opening_end_of_life_emissions")
        + F.col("envelope_end_of_life_emissions"),
    })
    keep = [*buildings.columns, "catalogue_function", "period", "wall_code", "roof_code", "ground_code", "wall_area",
            "wall_openings", "roof_area", "roof_openings", "roof_opening_type", "ground_area", "reason", *METRICS]
    return b.select(*keep)

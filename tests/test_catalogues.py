"""Catalogue and equipment queries against their SQL statements, plus literal cases."""

from __future__ import annotations

import os

import pytest

from urbancarbon.operators import catalogue_sql as S
from urbancarbon.plans import catalogues as K

from table_checks import assert_matches_sql

CASES = [
    (K.archetype_constructions, S.ARCHETYPE_CONSTRUCTIONS_SQL),
    (K.match_archetype, S.MATCH_ARCHETYPE_SQL),
    (K.construction_layers, S.CONSTRUCTION_LAYERS_SQL),
    (K.material_eol_factors, S.MATERIAL_EOL_FACTORS_SQL),
    (K.envelope_factors, S.ENVELOPE_FACTORS_SQL),
    (K.opening_factors, S.OPENING_FACTORS_SQL),
    (K.glazing_keys, S.GLAZING_KEYS_SQL),
    (K.catalogue_gaps, S.CATALOGUE_GAPS_SQL),
    (K.map_function, S.MAP_FUNCTION_SQL),
    (K.machine_emissions, S.MACHINE_EMISSIONS_SQL),
    (K.vehicle_emissions, S.VEHICLE_EMISSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_query_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_matches_sql(job(spark, root), root, sql)


def test_end_of_life_terms(spark):
    from pyspark.sql import functions as F

    from urbancarbon.functions.emissions import eol_terms

    t = eol_terms(F.lit(13.0), F.lit(0.9), F.lit(0.0), F.lit(1.0), F.lit(0.1))
    row = spark.range(1).select(*(v.alias(k) for k, v in t.items())).first()
    assert row.demolition == pytest.approx(56.6505225, abs=1e-6)
    assert row.onsite == pytest.approx(0.0, abs=1e-6)
    assert row.company == pytest.approx(7.24177935, abs=1e-6)
    assert row.landfill == pytest.approx(20.45732572, abs=1e-6)
    assert row.total == pytest.approx(84.34962757, abs=1e-6)


def test_construction_periods(spark):
    from pyspark.sql import functions as F

    from urbancarbon.functions.periods import construction_period

    years = [1000, 1900, 1910, 1945, 1999, 2011, 2019, 2020, 3000, 999, 3001, None]
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [r.p for r in df.select(construction_period(F.col("y")).alias("p")).collect()]
    assert got == ["1000_1900", "1000_1900", "1901_1910", "1941_1950", "1991_2000", "2011_2016", "2017_2019",
                   "2020_3000", "2020_3000", None, None, None]


def test_first_archetype_wins_even_without_wall(spark):
    from urbancarbon.operators.catalogue import match_archetype

    rows = [(0, "A", "p", "6", {"GroundFloor": {"opaque_surface_name": "g"}}),
            (1, "A", "p", "6", {"OutdoorsWall": {"opaque_surface_name": "w"}})]
    df = spark.createDataFrame(rows, "archetype_pos long, function string, period_of_construction string, "
                                     "climate_zone string, constructions map<string, struct<opaque_surface_name: string>>")
    r = match_archetype(df).first()
    assert (r.first_pos, r.wall_code, r.n_entries) == (0, None, 2)

"""Census validation queries against their SQL statements, plus literal cases."""

from __future__ import annotations

import pytest

from urbancarbon.operators import census as C
from urbancarbon.operators import census_sql as S
from urbancarbon.plans import validation as V

from table_checks import assert_matches_sql, assert_same_rows

CASES = [
    (V.district_codes, S.DISTRICT_CODES_SQL),
    (V.summarize_by_floors, S.SUMMARIZE_BY_FLOORS_SQL),
    (V.summarize_by_height, S.SUMMARIZE_BY_HEIGHT_SQL),
    (V.height_quality, S.HEIGHT_QUALITY_SQL),
    (V.missing_code_summary, S.MISSING_CODE_SUMMARY_SQL),
    (V.census_pivot, S.CENSUS_PIVOT_SQL),
    (V.census_units_area, S.CENSUS_UNITS_AREA_SQL),
    (V.comparison_table, S.COMPARISON_TABLE_SQL),
    (V.unit_share, S.UNIT_SHARE_SQL),
    (V.area_share, S.AREA_SHARE_SQL),
    (V.prefix_coverage, S.PREFIX_COVERAGE_SQL),
    (V.sorted_codes, S.SORTED_CODES_SQL),
    (V.top_postal_codes, S.TOP_POSTAL_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_validation_query_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_validation_query_on_odd_rows(spark, data_dir, job, sql):
    import os
    odd = os.path.join(data_dir, "odd")
    assert_matches_sql(job(spark, odd), odd, sql)


def test_prefix_rules(spark):
    from urbancarbon.operators.census import comparison_table

    # Made-up footprints: a no-break space inside a code, lower case, the text None,
    # an empty code, NULL, non-numeric and padded numbers.
    rows = [
        (1, "H2X 1A1", "Logement", "2", "7.0", "100.5"),
        (2, " h2x 1b2", "Logement", " 3 ", "n/a", "10"),
        (3, "None", "Logement", "1", "3.5", "1"),
        (4, "", "Logement", "1", "1.75", "2"),
        (5, None, "Logement", "1", "1", "1"),
        (6, "H2X", "Logement ", "2", "7", "5"),
        (7, "H2X", "Logement", "NaN", "10.5", "-"),
    ]
    fp = spark.createDataFrame(rows, "fid long, CODE_POSTA string, function string, NBR_ETAGE string, "
                                     "height string, total_area string")
    census = spark.createDataFrame([("H2X", "Total - Private  households by household size - 100% data", 4.0),
                                    ("H2X", "Row house", 2.0), ("H2X", "Row house", None)],
                                   "ALT_GEO_CODE string, CHARACTERISTIC_NAME string, C1_COUNT_TOTAL double")
    got = {r.code: r for r in comparison_table(fp, census).collect()}
    assert set(got) == {"H2X", "h2x", ""}
    assert got["H2X"].cleaned_units == 2
    assert got["H2X"].area_by_floors == 201.0
    assert got["H2X"].area_by_height == 201.0
    assert got["H2X"].census_units == 4.0 and got["H2X"].census_area == 240.0
    assert got["h2x"].cleaned_units == 1 and got["h2x"].area_by_floors == 30.0 and got["h2x"].area_by_height == 0.0
    assert got["h2x"].census_units == 0.0 and got["h2x"].census_area is None
    # 1.75 / 3.5 = 0.5 rounds half to even: 0 floors
    assert got[""].area_by_height == 0.0 and got[""].area_by_floors == 2.0


def test_align_to_codes_and_census_for_codes(spark):
    from urbancarbon.operators import census as C

    summary = spark.createDataFrame([("H2X", 3, 10.5), ("H2Y", 1, 2.0)], "code string, n bigint, area double")
    codes = spark.createDataFrame([("H2X",), ("H3A",), ("H3A",)], "code string")
    got = {r.code: (r.n, r.area) for r in C.align_to_codes(summary, codes).collect()}
    assert got == {"H2X": (3, 10.5), "H3A": (0, 0.0)}
    # Made-up census rows for two codes.
    census = spark.createDataFrame(
        [("H2X", "Total - Private households by household size - 100% data", 4.0),
         ("H2X", "Single-detached house", 2.0)], "ALT_GEO_CODE string, CHARACTERISTIC_NAME string, "
                                                 "C1_COUNT_TOTAL double")
    rows = {r.code: (r.units, r.area) for r in C.census_for_codes(codes, census).collect()}
    assert rows["H2X"][0] == 4.0 and rows["H2X"][1] == pytest.approx(320.0)
    assert rows["H3A"] == (0.0, None)


def _small_city(spark):
    """A made-up city: footprints of two prefixes and a census that knows one of them."""
    footprints = spark.createDataFrame(
        [(1, "H1A 1A1", "Logement", "2", "7", "100"), (2, "H1A1A2", "Logement", None, "8.75", "10"),
         (3, "H1A 1A1", "Commerce", "9", "9", "900"), (4, "H1B 1A1", "Logement", "NaN", "?", "50"),
         (5, "H1A 1A1", "Logement", "1", None, "n/a")],
        "fid long, CODE_POSTA string, function string, NBR_ETAGE string, height string, total_area string")
    census = spark.createDataFrame(
        [("H1A", "Row house", 2.0), ("H1A", "Movable dwelling", 1.0), ("H1A", C.HOUSEHOLDS_LABEL, 4.0),
         ("H1A", C.PRIVATE_DWELLINGS_LABEL, 6.0), ("H1C ", "Row house", 1.0)],
        "ALT_GEO_CODE string, CHARACTERISTIC_NAME string, C1_COUNT_TOTAL double")
    return footprints, census


def test_census_differences_by_hand(spark):
    rows = {(r.code, r.assumption): tuple(r)[2:] for r in C.census_differences(*_small_city(spark)).collect()}
    assert rows["H1A", "default"] == pytest.approx((-1.0, 100 / 3, 200 - 335.0, 135 * 100 / 335))
    assert rows["H1A", "revised"] == pytest.approx((-1.0, 100 / 3, 200 - 345.0, 145 * 100 / 345))
    assert rows["H1B", "default"] == rows["H1B", "revised"] == (1.0, 100.0, None, None)
    assert len(rows) == 4


def test_average_areas_replace_the_defaults(spark):
    census = _small_city(spark)[1]
    row = C.census_units_area(census, {"Row house": 200.0, "Remaining dwellings": 10.0}).where("code = 'H1A'").first()
    assert tuple(row) == ("H1A", 2.0, 6.0, 2 * 200.0 + 95.0 + 2 * 10.0)


def test_floors_come_from_the_height_where_undeclared(spark):
    footprints, census = _small_city(spark)
    summary = C.summarize_by_multiplier(footprints, C.floors_or_height(), function_value=C.RESIDENTIAL)
    codes = census.selectExpr("ALT_GEO_CODE AS code").distinct()
    assert sorted(map(tuple, C.align_to_codes(summary, codes).collect())) == [("H1A", 3, 220.0), ("H1C ", 0, 0.0)]

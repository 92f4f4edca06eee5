"""Census validation: postal-prefix summaries of a building layer against census counts.

The building side is one aggregate over the footprint layer, grouped by postal
prefix.  Spark combines it map-side, so a prefix that carries a large share of the
rows still sends one partial row per partition through the shuffle.  The census
side is a second, much smaller aggregate; the two meet in one left join on the
prefix.  Per-prefix tables are bounded by the prefix space (three characters), so
the share and ordering windows below run over a few thousand rows at most.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_label, numeric_text, postal_code, postal_prefix

RESIDENTIAL = "Logement"
MISSING_CODE_PREFIX = "Non"  # the prefix of the text "None"
FLOOR_HEIGHT = 3.5

# Census characteristic labels, after white-space normalisation, and our column names.
PRIVATE_DWELLINGS_LABEL = "Total private dwellings"
HOUSEHOLDS_LABEL = "Total - Private households by household size - 100% data"
REMAINING_DWELLINGS_LABEL = "Remaining dwellings"
CENSUS_COLUMNS = {
    "private_dwellings": PRIVATE_DWELLINGS_LABEL,
    "households": HOUSEHOLDS_LABEL,
    "single_detached": "Single-detached house",
    "semi_detached": "Semi-detached house",
    "row_house": "Row house",
    "duplex_apartment": "Apartment or flat in a duplex",
    "other_single_attached": "Other single-attached house",
    "movable": "Movable dwelling",
    "apartment_lt5": "Apartment in a building that has fewer than five storeys",
    "apartment_5plus": "Apartment in a building that has five or more storeys",
}

# Default average floor area (m2) of one dwelling of each census type.  A non-zero
# area for remaining dwellings switches the unit count to total private dwellings.
DEFAULT_AVERAGE_AREAS = {
    "Single-detached house": 160.0,
    "Semi-detached house": 160.0,
    "Row house": 120.0,
    "Apartment or flat in a duplex": 95.0,
    "Apartment in a building that has fewer than five storeys": 95.0,
    "Apartment in a building that has five or more storeys": 95.0,
    "Other single-attached house": 95.0,
    "Movable dwelling": 95.0,
    "Remaining dwellings": 0.0,
}


# Other average areas, for telling how much the comparison depends on them.
REVISED_AVERAGE_AREAS = {
    "Single-detached house": 198.0,
    "Semi-detached house": 125.0,
    "Row house": 135.0,
    "Other single-attached house": 120.0,
    "Apartment in a building that has fewer than five storeys": 85.0,
    "Apartment or flat in a duplex": 75.0,
    "Movable dwelling": 75.0,
    "Apartment in a building that has five or more storeys": 75.0,
}


@dataclass(frozen=True)
class FootprintFields:
    """Names of the footprint columns that validation reads."""

    fid: str = "fid"
    code: str = "CODE_POSTA"
    function: str = "function"
    floors: str = "NBR_ETAGE"
    height: str = "height"
    area: str = "total_area"


DEFAULT_FIELDS = FootprintFields()


def floors_from_height(height: Column, divisor: float = FLOOR_HEIGHT) -> Column:
    """Floors estimated as height / divisor, rounded half to even; missing height gives 0."""
    if divisor == 0:
        raise ValueError("the floor height must not be 0")
    return F.coalesce(F.bround(height / F.lit(float(divisor)), 0), F.lit(0.0))


def _is(c: Column, value: str) -> Column:
    return F.coalesce(c == F.lit(value), F.lit(False))


def prefix_summary(
    footprints: DataFrame,
    fields: FootprintFields = DEFAULT_FIELDS,
    prefix_len: int = 3,
    function_value: str | None = RESIDENTIAL,
    floor_height: float = FLOOR_HEIGHT,
) -> DataFrame:
    """One aggregate per postal prefix carrying every figure validation needs.

    Columns: code, first_fid, n_rows (all uses), n (rows passing the use filter),
    area_by_floors_raw and area_by_height_raw (unrounded sums over those rows).
    With ``function_value=None`` every row passes the filter.  The filter sits
    inside the aggregate, so a prefix with no matching row keeps its zero row.
    """
    area = numeric_text(fields.area)
    floors = numeric_text(fields.floors)
    by_height = floors_from_height(numeric_text(fields.height), floor_height)
    keep = F.lit(True) if function_value is None else _is(F.col(fields.function), function_value)
    return (
        footprints.select(
            F.col(fields.fid).alias("fid"),
            postal_prefix(fields.code, prefix_len).alias("code"),
            keep.alias("keep"),
            (area * floors).alias("x_floors"),
            (area * by_height).alias("x_height"),
        )
        .groupBy("code")
        .agg(
            F.min("fid").alias("first_fid"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if("keep").alias("n"),
            F.sum(F.when(F.col("keep"), F.col("x_floors"))).alias("area_by_floors_raw"),
            F.sum(F.when(F.col("keep"), F.col("x_height"))).alias("area_by_height_raw"),
        )
    )


def _round_area(c: str) -> Column:
    return F.bround(F.coalesce(F.col(c), F.lit(0.0)), 2)


def district_codes(footprints: DataFrame, fields: FootprintFields = DEFAULT_FIELDS, prefix_len: int = 3) -> DataFrame:
    """Distinct non-NULL prefixes with the least fid carrying each (first-seen order) and the row count."""
    s = prefix_summary(footprints, fields, prefix_len, function_value=None)
    return s.where(F.col("code").isNotNull()).select("code", "first_fid", "n_rows")


def summarize_by_floors(footprints: DataFrame, fields: FootprintFields = DEFAULT_FIELDS, prefix_len: int = 3,
                        function_value: str | None = None) -> DataFrame:
    """Per prefix: rows and sum(total_area x floors), rounded half-even to 2 places."""
    s = prefix_summary(footprints, fields, prefix_len, function_value)
    return s.where(F.col("code").isNotNull()).select(
        "code", "n", _round_area("area_by_floors_raw").alias("area"))


def summarize_by_height(footprints: DataFrame, fields: FootprintFields = DEFAULT_FIELDS, prefix_len: int = 3,
                        function_value: str | None = None, floor_height: float = FLOOR_HEIGHT) -> DataFrame:
    """Per prefix: rows and sum(total_area x floors estimated from height), rounded to 2 places."""
    s = prefix_summary(footprints, fields, prefix_len, function_value, floor_height)
    return s.where(F.col("code").isNotNull()).select(
        "code", "n", _round_area("area_by_height_raw").alias("area"))


def summarize_by_multiplier(footprints: DataFrame, multiplier: Column, fields: FootprintFields = DEFAULT_FIELDS,
                            prefix_len: int = 3, function_value: str | None = None) -> DataFrame:
    """Per prefix: rows and sum(total_area x multiplier) for any per-row multiplier column."""
    keep = F.lit(True) if function_value is None else _is(F.col(fields.function), function_value)
    return (
        footprints.select(postal_prefix(fields.code, prefix_len).alias("code"), keep.alias("keep"),
                          (numeric_text(fields.area) * multiplier).alias("x"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count_if("keep").alias("n"), F.sum(F.when(F.col("keep"), F.col("x"))).alias("x"))
        .select("code", "n", _round_area("x").alias("area"))
    )


def height_quality(footprints: DataFrame, height: str = "height") -> DataFrame:
    """Counts and percentages of missing (or non-numeric) and zero heights over all rows."""
    h = numeric_text(height)
    agg = footprints.select(h.alias("h")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("h").isNull()).alias("n_missing"),
        F.count_if(F.col("h") == 0).alias("n_zero"),
    )

    def pct(c: str) -> Column:
        return F.coalesce(F.bround(F.try_divide(F.col(c) * F.lit(100.0), F.col("n_rows")), 2), F.lit(0.0))

    return agg.select("n_rows", "n_missing", pct("n_missing").alias("pct_missing"),
                      "n_zero", pct("n_zero").alias("pct_zero"))


def missing_code_summary(footprints: DataFrame, fields: FootprintFields = DEFAULT_FIELDS, prefix_len: int = 3,
                         function_value: str = RESIDENTIAL, floor_height: float = FLOOR_HEIGHT) -> DataFrame:
    """Residential rows whose postal code is NULL (kind 'null') or the text None (kind 'Non')."""
    area = numeric_text(fields.area)
    x_floors = area * numeric_text(fields.floors)
    x_height = area * floors_from_height(numeric_text(fields.height), floor_height)
    prefix = postal_prefix(fields.code, prefix_len)
    kind = F.when(F.col(fields.code).isNull(), F.lit("null")).when(prefix == MISSING_CODE_PREFIX, F.lit("Non"))
    found = (
        footprints.where(_is(F.col(fields.function), function_value))
        .select(kind.alias("kind"), x_floors.alias("xf"), x_height.alias("xh"))
        .where(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("xf").alias("xf"), F.sum("xh").alias("xh"))
    )
    spark = footprints.sparkSession
    kinds = spark.createDataFrame([("null",), ("Non",)], "kind string")
    return kinds.join(F.broadcast(found), "kind", "left").select(
        "kind",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        _round_area("xf").alias("area_by_floors"),
        _round_area("xh").alias("area_by_height"),
    )


def census_pivot(census: DataFrame, code: str = "ALT_GEO_CODE", label: str = "CHARACTERISTIC_NAME",
                 count: str = "C1_COUNT_TOTAL", columns: dict | None = None) -> DataFrame:
    """One row per exact census code with summed counts per normalised label; missing gives 0.

    Written as conditional sums rather than ``pivot`` so that the label list is part
    of the plan and no extra job is needed to find the pivot values.
    """
    columns = columns or CENSUS_COLUMNS
    lab = normalize_label(label)
    aggs = [
        F.coalesce(F.sum(F.when(lab == F.lit(text), F.col(count))), F.lit(0.0)).cast("double").alias(name)
        for name, text in columns.items()
    ]
    return census.groupBy(F.col(code).alias("code")).agg(*aggs)


def census_units_area(census: DataFrame, average_areas: Mapping[str, float] | None = None,
                      code: str = "ALT_GEO_CODE", label: str = "CHARACTERISTIC_NAME",
                      count: str = "C1_COUNT_TOTAL") -> DataFrame:
    """Per census code: remaining dwellings, dwelling units and census floor area.

    remaining = max(private dwellings - households, 0); units = households, or private
    dwellings when the configured area of remaining dwellings is not 0; area = the
    sum of count x average area over dwelling types plus remaining x its average.
    ``average_areas`` replaces the default areas of the dwelling types that it names.
    """
    types = {**DEFAULT_AVERAGE_AREAS, **(average_areas or {})}
    remaining_area = float(types.pop(REMAINING_DWELLINGS_LABEL))
    columns = {"private": PRIVATE_DWELLINGS_LABEL, "households": HOUSEHOLDS_LABEL}
    columns.update({f"t{i}": lab for i, lab in enumerate(types)})
    wide = census_pivot(census, code, label, count, columns)
    remaining = F.greatest(F.col("private") - F.col("households"), F.lit(0.0))
    units = F.col("private") if remaining_area != 0 else F.col("households")
    area = F.lit(0.0)
    for i, avg in enumerate(types.values()):
        area = area + F.col(f"t{i}") * F.lit(float(avg))
    area = area + remaining * F.lit(remaining_area)
    return wide.select("code", remaining.alias("remaining"), units.cast("double").alias("units"),
                       area.alias("area"))


def comparison_table(footprints: DataFrame, census: DataFrame, fields: FootprintFields = DEFAULT_FIELDS,
                     average_areas: Mapping[str, float] | None = None, prefix_len: int = 3,
                     function_value: str = RESIDENTIAL, floor_height: float = FLOOR_HEIGHT) -> DataFrame:
    """Per postal prefix: cleaned residential units and floor areas against the census.

    Codes are all distinct non-NULL prefixes except 'Non'.  census_units is 0 for a
    code without census rows, while census_area stays NULL for it.
    ``area_by_floors`` uses declared floors and ``area_by_height`` floors estimated
    from height.
    """
    s = prefix_summary(footprints, fields, prefix_len, function_value, floor_height)
    return comparison_from_summary(s, census, average_areas)


def comparison_from_summary(s: DataFrame, census: DataFrame,
                            average_areas: Mapping[str, float] | None = None) -> DataFrame:
    """The comparison table from a per-prefix summary (``prefix_summary`` columns) and the census."""
    s = s.where(F.col("code").isNotNull() & (F.col("code") != F.lit(MISSING_CODE_PREFIX)))
    c = census_units_area(census, average_areas)
    cleaned = F.col("n").cast("bigint")
    units = F.coalesce(F.col("units"), F.lit(0.0))
    return s.join(c, "code", "left").select(
        "code",
        cleaned.alias("cleaned_units"),
        units.alias("census_units"),
        (cleaned - units).alias("unit_difference"),
        _round_area("area_by_height_raw").alias("area_by_height"),
        _round_area("area_by_floors_raw").alias("area_by_floors"),
        F.col("area").alias("census_area"),
    )


def census_differences(footprints: DataFrame, census: DataFrame,
                       assumptions: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Per postal prefix and assumption on average areas, differences from the census, absolute and in percent.

    Unit differences are a percentage of the cleaned count (0 when that is 0), area
    differences one of the census area (NULL when that is 0 or the census lacks the code).
    The footprints are summed once, whatever the number of assumptions.
    """
    assumptions = assumptions or {"default": {}, "revised": REVISED_AVERAGE_AREAS}
    s = prefix_summary(footprints).where(F.col("code").isNotNull() & (F.col("code") != F.lit(MISSING_CODE_PREFIX)))
    areas = [census_units_area(census, a).withColumn("assumption", F.lit(name)) for name, a in assumptions.items()]
    each = s.withColumn("assumption", F.explode(F.array(*map(F.lit, assumptions))))
    units = F.col("n") - F.coalesce("units", F.lit(0.0))
    area = _round_area("area_by_floors_raw") - F.col("area")
    return each.join(reduce(DataFrame.unionByName, areas), ["code", "assumption"], "left").select(
        "code", "assumption", units.alias("unit_difference"),
        F.coalesce(F.try_divide(F.abs(units) * 100.0, F.col("n")), F.lit(0.0)).alias("unit_percent"),
        F.bround(area, 2).alias("area_difference"), F.try_divide(F.abs(area) * 100.0, F.col("area")).alias("area_percent"))


def floors_or_height(fields: FootprintFields = DEFAULT_FIELDS, floor_height: float = FLOOR_HEIGHT) -> Column:
    """Declared floors, or where they are missing the floors that the height gives, or NULL without either."""
    return F.coalesce(numeric_text(fields.floors), F.bround(numeric_text(fields.height) / F.lit(floor_height), 0))


def _share(df: DataFrame, value: str) -> DataFrame:
    # The window has no partition key: it runs over the per-code table only.
    total = F.sum(F.col(value)).over(Window.partitionBy())
    share = F.when(total != 0, F.try_divide(F.col(value) * F.lit(100.0), total))
    return df.withColumn("share", share)


def unit_share(footprints: DataFrame, fields: FootprintFields = DEFAULT_FIELDS, prefix_len: int = 3,
               function_value: str = RESIDENTIAL) -> DataFrame:
    """Each prefix's percentage of all residential rows (codes as in the comparison table)."""
    s = prefix_summary(footprints, fields, prefix_len, function_value)
    s = s.where(F.col("code").isNotNull() & (F.col("code") != F.lit(MISSING_CODE_PREFIX)))
    return _share(s.select("code", "n"), "n")


def area_share(footprints: DataFrame, fields: FootprintFields = DEFAULT_FIELDS, prefix_len: int = 3,
               function_value: str = RESIDENTIAL) -> DataFrame:
    """Each prefix's percentage of the residential floor area, from the per-code rounded areas."""
    s = prefix_summary(footprints, fields, prefix_len, function_value)
    s = s.where(F.col("code").isNotNull() & (F.col("code") != F.lit(MISSING_CODE_PREFIX)))
    return _share(s.select("code", _round_area("area_by_floors_raw").alias("area")), "area")


def prefix_coverage(footprints: DataFrame, census: DataFrame, fields: FootprintFields = DEFAULT_FIELDS,
                    prefix_len: int = 3, census_code: str = "ALT_GEO_CODE") -> DataFrame:
    """Codes found in the footprints, in the census, or in both."""
    s = prefix_summary(footprints, fields, prefix_len, function_value=None)
    s = s.where(F.col("code").isNotNull() & (F.col("code") != F.lit(MISSING_CODE_PREFIX)))
    c = census.select(F.col(census_code).alias("code")).distinct().withColumn("in_census", F.lit(True))
    return s.select("code", "n_rows").join(c, "code", "full").select(
        "code",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_footprints"),
        F.coalesce(F.col("in_census"), F.lit(False)).alias("in_census"),
    )


def sorted_codes(census: DataFrame, census_code: str = "ALT_GEO_CODE") -> DataFrame:
    """Distinct census codes in ascending code-point order with their position from 1.

    The distinct code list is tiny next to the census rows; numbering it is a
    single sorted pass.
    """
    codes = census.select(F.col(census_code).alias("code")).distinct()
    return codes.select("code", F.row_number().over(Window.orderBy("code")).cast("int").alias("position"))


def top_postal_codes(footprints: DataFrame, code: str = "CODE_POSTA", k: int = 20) -> DataFrame:
    """The ``k`` full postal codes with the most footprints, ties by code; rank from 1.

    Counting is a map-side-combined aggregate; the top-k is Spark's
    TakeOrderedAndProject, which keeps ``k`` rows per partition.
    """
    c = postal_code(code)
    counts = (
        footprints.select(c.alias("code"))
        .where(F.col("code").isNotNull() & (F.col("code") != "") & (F.col("code") != "NONE"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.desc("n"), F.asc("code")).limit(k)
    return top.select("code", "n", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("code")))
                      .cast("int").alias("rank"))


def align_to_codes(summary: DataFrame, codes: DataFrame, count_col: str = "n", area_col: str = "area") -> DataFrame:
    """A per-code summary restricted to the listed ``codes``; a listed code without a row gets 0 and 0.0.

    ``codes`` is a small table with a ``code`` column, so the join keeps the
    summary's partitioning and only the code list moves.
    """
    listed = codes.select("code").distinct()
    return listed.join(summary, "code", "left").select(
        "code", F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col),
        F.coalesce(F.col(area_col), F.lit(0.0)).alias(area_col))


def uses_by_code(footprints: DataFrame, codes: DataFrame, fields: FootprintFields = DEFAULT_FIELDS, prefix_len: int = 3) -> DataFrame:
    """For every listed code and every use that footprints have: how many there are, and their floor area; zeros where none.

    The result has a row for each combination.  Both lists are short, and only footprint sums are joined to them.
    """
    area = numeric_text(fields.area) * numeric_text(fields.floors)
    summary = footprints.select(postal_prefix(fields.code, prefix_len).alias("code"), F.col(fields.function).alias("function"), area.alias("x")).groupBy("code", "function").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"))
    uses = summary.select(F.col("function").alias("use")).distinct()
    every = codes.select(F.col("code").alias("listed")).distinct().crossJoin(uses)
    joined = every.join(summary, (F.col("listed") == F.col("code")) & F.col("use").eqNullSafe(F.col("function")), "left")
    return joined.select(F.col("listed").alias("code"), F.col("use").alias("function"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), _round_area("x").alias("area"))


def census_for_codes(codes: DataFrame, census: DataFrame,
                     average_areas: Mapping[str, float] | None = None) -> DataFrame:
    """Census units and floor area for the listed codes: units 0 and area NULL for a code without census rows."""
    c = census_units_area(census, average_areas)
    return codes.select("code").distinct().join(c, "code", "left").select(
        "code", F.coalesce(F.col("units"), F.lit(0.0)).alias("units"), F.col("area").alias("area"))

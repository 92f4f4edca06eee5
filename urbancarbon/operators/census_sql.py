"""SQL statements of the census-validation figures, for DuckDB over the same tables."""

from __future__ import annotations

from .census import CENSUS_COLUMNS
from .sql_common import floors_from_height, label, no_ws, num, prefix

_X_FLOORS = f"{num('total_area')} * {num('NBR_ETAGE')}"
_X_HEIGHT = f"{num('total_area')} * {floors_from_height('height')}"
_RES = "coalesce(function = 'Logement', false)"

_PREFIXES = f"""
SELECT {prefix('CODE_POSTA')} AS code, fid, {_RES} AS res,
       {_X_FLOORS} AS xf, {_X_HEIGHT} AS xh
FROM footprints"""

_CODE_SUMMARY = f"""
SELECT code, min(fid) AS first_fid, count(*) AS n_rows, count(*) FILTER (WHERE res) AS n,
       sum(xf) FILTER (WHERE res) AS xf, sum(xh) FILTER (WHERE res) AS xh
FROM ({_PREFIXES}) p WHERE code IS NOT NULL AND code <> 'Non' GROUP BY code"""

DISTRICT_CODES_SQL = f"""
SELECT code, min(fid) AS first_fid, count(*) AS n_rows
FROM ({_PREFIXES}) p WHERE code IS NOT NULL GROUP BY code"""

SUMMARIZE_BY_FLOORS_SQL = f"""
SELECT code, count(*) AS n, round_even(coalesce(sum(xf), 0.0), 2) AS area
FROM ({_PREFIXES}) p WHERE code IS NOT NULL GROUP BY code"""

SUMMARIZE_BY_HEIGHT_SQL = f"""
SELECT code, count(*) AS n, round_even(coalesce(sum(xh), 0.0), 2) AS area
FROM ({_PREFIXES}) p WHERE code IS NOT NULL GROUP BY code"""

HEIGHT_QUALITY_SQL = f"""
WITH h AS (SELECT {num('height')} AS h FROM footprints),
c AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE h IS NULL) AS n_missing,
             count(*) FILTER (WHERE h = 0) AS n_zero FROM h)
SELECT n_rows, n_missing,
       coalesce(round_even(n_missing * 100.0 / nullif(n_rows, 0), 2), 0.0) AS pct_missing,
       n_zero,
       coalesce(round_even(n_zero * 100.0 / nullif(n_rows, 0), 2), 0.0) AS pct_zero
FROM c"""

MISSING_CODE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT CASE WHEN CODE_POSTA IS NULL THEN 'null'
              WHEN {prefix('CODE_POSTA')} = 'Non' THEN 'Non' END AS kind,
         {_X_FLOORS} AS xf, {_X_HEIGHT} AS xh
  FROM footprints WHERE {_RES}),
k AS (SELECT * FROM (VALUES ('null'), ('Non')) t(kind))
SELECT k.kind, CAST(count(r.kind) AS BIGINT) AS n,
       round_even(coalesce(sum(r.xf), 0.0), 2) AS area_by_floors,
       round_even(coalesce(sum(r.xh), 0.0), 2) AS area_by_height
FROM k LEFT JOIN r ON r.kind = k.kind GROUP BY k.kind"""

_PIVOT_COLS = ",\n       ".join(
    f"CAST(coalesce(sum(C1_COUNT_TOTAL) FILTER (WHERE lab = '{text}'), 0) AS DOUBLE) AS {name}"
    for name, text in CENSUS_COLUMNS.items())

CENSUS_PIVOT_SQL = f"""
SELECT ALT_GEO_CODE AS code,
       {_PIVOT_COLS}
FROM (SELECT *, {label('CHARACTERISTIC_NAME')} AS lab FROM census) c
GROUP BY ALT_GEO_CODE"""

CENSUS_UNITS_AREA_SQL = f"""
SELECT code, greatest(private_dwellings - households, 0.0) AS remaining, households AS units,
       160.0 * (single_detached + semi_detached) + 120.0 * row_house
       + 95.0 * (duplex_apartment + other_single_attached + movable + apartment_lt5 + apartment_5plus)
       + 0.0 * greatest(private_dwellings - households, 0.0) AS area
FROM ({CENSUS_PIVOT_SQL}) w"""

COMPARISON_TABLE_SQL = f"""
WITH s AS ({_CODE_SUMMARY}), c AS ({CENSUS_UNITS_AREA_SQL})
SELECT s.code, CAST(s.n AS BIGINT) AS cleaned_units, coalesce(c.units, 0.0) AS census_units,
       s.n - coalesce(c.units, 0.0) AS unit_difference,
       round_even(coalesce(s.xh, 0.0), 2) AS area_by_height,
       round_even(coalesce(s.xf, 0.0), 2) AS area_by_floors,
       c.area AS census_area
FROM s LEFT JOIN c ON s.code = c.code"""

UNIT_SHARE_SQL = f"""
WITH s AS ({_CODE_SUMMARY})
SELECT code, n, CASE WHEN sum(n) OVER () <> 0 THEN n * 100.0 / sum(n) OVER () END AS share FROM s"""

AREA_SHARE_SQL = f"""
WITH s AS (SELECT code, round_even(coalesce(xf, 0.0), 2) AS area FROM ({_CODE_SUMMARY}) q)
SELECT code, area, CASE WHEN sum(area) OVER () <> 0 THEN area * 100.0 / sum(area) OVER () END AS share FROM s"""

PREFIX_COVERAGE_SQL = f"""
WITH s AS ({_CODE_SUMMARY}), c AS (SELECT DISTINCT ALT_GEO_CODE AS code FROM census)
SELECT coalesce(s.code, c.code) AS code, CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_footprints,
       c.code IS NOT NULL AS in_census
FROM s FULL JOIN c ON s.code = c.code"""

SORTED_CODES_SQL = """
SELECT code, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS position
FROM (SELECT DISTINCT ALT_GEO_CODE AS code FROM census) c"""

TOP_POSTAL_CODES_SQL = f"""
WITH c AS (SELECT upper({no_ws('CODE_POSTA')}) AS code FROM footprints),
n AS (SELECT code, count(*) AS n FROM c WHERE code IS NOT NULL AND code <> '' AND code <> 'NONE' GROUP BY code)
SELECT code, n, CAST(row_number() OVER (ORDER BY n DESC, code) AS INTEGER) AS rank
FROM n ORDER BY n DESC, code LIMIT 20"""

USES_BY_CODE_SQL = f"""
WITH codes AS (SELECT DISTINCT ALT_GEO_CODE AS code FROM census),
uses AS (SELECT DISTINCT function FROM footprints),
located AS (SELECT {prefix('CODE_POSTA')} AS code, function, {_X_FLOORS} AS xf FROM footprints)
SELECT c.code, u.function, count(l.code) AS n, round_even(coalesce(sum(l.xf), 0.0), 2) AS area
FROM codes c CROSS JOIN uses u
LEFT JOIN located l ON l.code = c.code AND l.function IS NOT DISTINCT FROM u.function
GROUP BY c.code, u.function"""

"""SQL statements of the layer figures, for DuckDB over the same tables."""

from __future__ import annotations

from ..functions.periods import PERIOD_BANDS
from .sql_common import num

PERIOD_CASE = "CASE " + " ".join(
    f"WHEN year_of_construction BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in PERIOD_BANDS) + " END"

CONSTRUCTION_PERIOD_SQL = f"""
SELECT fid, year_of_construction, {PERIOD_CASE} AS period FROM footprints"""

STOCK_BY_PERIOD_AND_USE_SQL = f"""
SELECT {PERIOD_CASE} AS period, function, count(*) AS n,
       coalesce(sum({num('total_area')} * {num('NBR_ETAGE')}), 0.0) AS floor_area
FROM footprints GROUP BY ALL"""

_EMPTY = "(geometry IS NULL OR len(geometry) = 0)"

LAYER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS layer, count(*) AS n, count(*) FILTER (WHERE {_EMPTY}) AS n_null_geometry FROM {t}"
    for t in ("footprints", "parcels", "land_use", "districts"))

SELECT_VALUES_SQL = "SELECT fid, address FROM footprints WHERE function = 'Logement'"

SPLIT_LAYER_SQL = """
WITH r AS (SELECT fid, row_number() OVER (ORDER BY fid) - 1 AS r, count(*) OVER () AS c FROM footprints),
k AS (SELECT fid, r, c // 119 AS k FROM r)
SELECT fid, CAST(CASE WHEN k > 0 THEN least(r // k, 119) ELSE 119 END AS INTEGER) AS zone FROM k"""

MERGE_LAYERS_SQL = """
SELECT 'footprints' AS layer, fid, geometry, CODE_POSTA, function, NBR_ETAGE, height, total_area,
       year_of_construction, address, modified_at, NULL::VARCHAR AS lot_number, NULL::DOUBLE AS assessed_value,
       NULL::VARCHAR AS zoning, NULL::VARCHAR AS land_use, NULL::VARCHAR AS use_code FROM footprints
UNION ALL
SELECT 'parcels', fid, geometry, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, lot_number, assessed_value, zoning,
       NULL, NULL FROM parcels
UNION ALL
SELECT 'land_use', fid, geometry, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, land_use,
       use_code FROM land_use"""

TILE_LAYER_SQL = """
WITH p AS (SELECT fid, flatten(flatten(geometry)) AS pts FROM footprints WHERE NOT (geometry IS NULL OR len(geometry) = 0)),
b AS (SELECT fid, list_min(list_transform(pts, lambda q: q[1])) AS xmin, list_min(list_transform(pts, lambda q: q[2])) AS ymin,
             list_max(list_transform(pts, lambda q: q[1])) AS xmax, list_max(list_transform(pts, lambda q: q[2])) AS ymax FROM p)
SELECT fid, cx AS cell_x, cy AS cell_y, xmin, ymin, xmax, ymax
FROM b, unnest(range(CAST(floor(xmin / 250.0) AS BIGINT), CAST(floor(xmax / 250.0) AS BIGINT) + 1)) t1(cx),
     unnest(range(CAST(floor(ymin / 250.0) AS BIGINT), CAST(floor(ymax / 250.0) AS BIGINT) + 1)) t2(cy)"""

WITH_AREA_SQL = """
SELECT fid,
  CASE WHEN geometry IS NULL OR len(geometry) = 0 THEN NULL ELSE
    list_sum(list_transform(geometry, lambda part:
      2 * coalesce(list_transform(part, lambda r: abs(CASE WHEN len(r) >= 3 THEN
          list_sum(list_transform(range(2, len(r)), lambda i:
            (r[i][1] - r[1][1]) * (r[i + 1][2] - r[1][2]) - (r[i + 1][1] - r[1][1]) * (r[i][2] - r[1][2]))) / 2.0
        ELSE 0.0 END))[1], 0.0)
      - coalesce(list_sum(list_transform(part, lambda r: abs(CASE WHEN len(r) >= 3 THEN
          list_sum(list_transform(range(2, len(r)), lambda i:
            (r[i][1] - r[1][1]) * (r[i + 1][2] - r[1][2]) - (r[i + 1][1] - r[1][1]) * (r[i][2] - r[1][2]))) / 2.0
        ELSE 0.0 END))), 0.0)))
  END AS area
FROM footprints"""

EDIT_FIELDS_SQL = "SELECT fid, geometry, lot_number, zoning, CAST(NULL AS DOUBLE) AS Area FROM parcels"

"""The request jobs restated as DuckDB SQL over the same tables, used as an independent test.

``REJECT_REQUESTS_SQL`` lists each refused request with the first check it
fails, walking the JSON with DuckDB's own parser; ``INGEST_REQUESTS_SQL`` gives
the typed features of the others and ``REQUEST_ARCHETYPES_SQL`` their catalogue
lookups.
"""

# A request body checked feature by feature: every rule of the request format.
REJECT_REQUESTS_SQL = r"""
WITH src AS (
    SELECT request_id, received_at, export_format,
           CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END AS body
    FROM requests
),
parsed AS (
    SELECT *, json_valid(body) AS ok_json FROM src
),
docs AS (
    SELECT *, CASE WHEN ok_json THEN CAST(body AS JSON) END AS doc FROM parsed
),
feats AS (
    SELECT d.request_id, f.value AS f
    FROM docs d, json_each(json_extract(d.doc, '$.features')) AS f
    WHERE d.ok_json AND json_type(d.doc) = 'OBJECT' AND json_type(d.doc, '$.features') = 'ARRAY'
),
feature_checks AS (
    SELECT request_id,
        coalesce(
            json_type(f) = 'OBJECT'
            AND list_sort(json_keys(f)) = ['geometry', 'id', 'properties', 'type']
            AND json_type(f, '$.type') = 'VARCHAR'
            AND json_type(f, '$.id') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract_string(f, '$.id') AS BIGINT) IS NOT NULL
            AND json_type(f, '$.geometry') = 'OBJECT'
            AND list_sort(json_keys(json_extract(f, '$.geometry'))) = ['coordinates', 'type']
            AND json_type(f, '$.geometry.type') = 'VARCHAR'
            AND json_type(f, '$.geometry.coordinates') = 'ARRAY'
            AND coalesce(list_bool_and([
                json_type(r) = 'ARRAY' AND coalesce(list_bool_and([
                    json_type(p) = 'ARRAY' AND coalesce(list_bool_and([
                        json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        FOR x IN json_extract(p, '$[*]')]), true)
                    FOR p IN json_extract(r, '$[*]')]), true)
                FOR r IN json_extract(f, '$.geometry.coordinates[*]')]), true)
            AND json_type(f, '$.properties') = 'OBJECT'
            AND list_sort(json_keys(json_extract(f, '$.properties')))
                = ['address', 'function', 'height', 'name', 'year_of_construction']
            AND json_type(f, '$.properties.name') = 'VARCHAR'
            AND json_type(f, '$.properties.address') = 'VARCHAR'
            AND json_type(f, '$.properties.function') = 'VARCHAR'
            AND (json_type(f, '$.properties.height') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR (json_type(f, '$.properties.height') = 'VARCHAR'
                     AND regexp_full_match(trim(json_extract_string(f, '$.properties.height')),
                                           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
            AND json_type(f, '$.properties.year_of_construction') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract_string(f, '$.properties.year_of_construction') AS BIGINT) IS NOT NULL,
        false) AS ok
    FROM feats
),
bodies AS (
    SELECT d.request_id,
        d.ok_json
        AND json_type(d.doc) = 'OBJECT'
        AND list_sort(json_keys(d.doc)) = ['features', 'type']
        AND json_type(d.doc, '$.type') = 'VARCHAR'
        AND json_type(d.doc, '$.features') = 'ARRAY'
        AND coalesce((SELECT bool_and(c.ok) FROM feature_checks c WHERE c.request_id = d.request_id), true)
        AS ok_body
    FROM docs d
)
SELECT d.request_id,
       CASE WHEN NOT d.ok_json THEN 'parse'
            WHEN NOT coalesce(b.ok_body, false) THEN 'schema'
            ELSE 'format' END AS stage,
       d.received_at
FROM docs d JOIN bodies b USING (request_id)
WHERE NOT d.ok_json OR NOT coalesce(b.ok_body, false)
   OR NOT (d.export_format IS NULL OR lower(trim(d.export_format)) IN ('', 'csv'))
"""

# One row per feature of every request that passes all checks, typed as the ingest job types it.
INGEST_REQUESTS_SQL = r"""
WITH refused AS (""" + REJECT_REQUESTS_SQL + r"""),
accepted AS (
    SELECT request_id, received_at,
           CAST(CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END AS JSON) AS doc
    FROM requests
    WHERE request_id NOT IN (SELECT request_id FROM refused)
)
SELECT a.request_id,
       CAST(f.key AS INTEGER) AS feature_pos,
       CAST(json_extract_string(f.value, '$.id') AS BIGINT) AS feature_id,
       json_extract_string(f.value, '$.properties.name') AS name,
       json_extract_string(f.value, '$.properties.address') AS address,
       json_extract_string(f.value, '$.properties.function') AS function,
       CAST(trim(json_extract_string(f.value, '$.properties.height')) AS DOUBLE) AS height,
       CAST(json_extract_string(f.value, '$.properties.year_of_construction') AS INTEGER) AS year_of_construction,
       json_extract_string(f.value, '$.geometry.type') AS geometry_type,
       CAST(json_extract(f.value, '$.geometry.coordinates') AS DOUBLE[][][]) AS coordinates,
       a.received_at
FROM accepted a, json_each(json_extract(a.doc, '$.features')) AS f
"""


def _period_case(year: str) -> str:
    from ..functions.periods import PERIOD_BANDS

    whens = " ".join(f"WHEN {year} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in PERIOD_BANDS)
    return f"CASE {whens} END"


# Catalogue function, construction period and archetype wall code of every accepted request building.
REQUEST_ARCHETYPES_SQL = r"""
WITH feats AS (""" + INGEST_REQUESTS_SQL + r"""),
to_hub AS (
    SELECT from_label, min(to_label) AS hub FROM use_mapping WHERE mapping = 'use_to_hub' GROUP BY from_label
),
to_catalogue AS (
    SELECT from_label, min(to_label) AS fn FROM use_mapping WHERE mapping = 'hub_to_catalogue' GROUP BY from_label
),
firsts AS (
    SELECT function, period_of_construction,
           arg_min(constructions['OutdoorsWall'].opaque_surface_name, archetype_pos) AS wall_code
    FROM archetypes WHERE climate_zone = '6'
    GROUP BY function, period_of_construction
),
mapped AS (
    SELECT f.request_id, f.feature_pos, c.fn AS catalogue_function,
           """ + _period_case("f.year_of_construction") + r""" AS period
    FROM feats f
    LEFT JOIN to_hub h ON h.from_label = f.function
    LEFT JOIN to_catalogue c ON c.from_label = h.hub
)
SELECT m.request_id, m.feature_pos, m.catalogue_function, m.period, a.wall_code,
       CASE WHEN m.catalogue_function IS NULL THEN 'function'
            WHEN m.period IS NULL THEN 'period'
            WHEN a.wall_code IS NULL THEN 'archetype' END AS reason
FROM mapped m
LEFT JOIN firsts a ON a.function = m.catalogue_function AND a.period_of_construction = m.period
"""

"""SQL statements of the catalogue figures, for DuckDB over the same tables."""

from __future__ import annotations

from .sql_common import num

_EOL = ("4.3577325 * {m} + recycling_ratio * (onsite_recycling_ratio * 2.0576313 * {m})"
        " + recycling_ratio * (company_recycling_ratio * 0.6189555 * {m}) + landfilling_ratio * 15.7364044 * {m}")

ARCHETYPE_CONSTRUCTIONS_SQL = """
SELECT archetype_pos, function, period_of_construction, climate_zone, e.key AS surface_type,
       e.value.opaque_surface_name AS code
FROM (SELECT *, unnest(map_entries(constructions)) AS e FROM archetypes) a"""

MATCH_ARCHETYPE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY function, period_of_construction, climate_zone
                               ORDER BY archetype_pos) AS rn,
         count(*) OVER (PARTITION BY function, period_of_construction, climate_zone) AS n_entries
  FROM archetypes)
SELECT function, period_of_construction, climate_zone, archetype_pos AS first_pos,
       constructions['OutdoorsWall'].opaque_surface_name AS wall_code, n_entries
FROM r WHERE rn = 1"""

_FIRST = """
SELECT code, type, layers FROM (
  SELECT *, row_number() OVER (PARTITION BY code, type ORDER BY construction_pos) AS rn FROM constructions) c
WHERE rn = 1"""

_LAYERS = f"""
SELECT f.code, f.type, l.key AS material_name, l.value AS thickness, m.material_name IS NOT NULL AS known,
       m.no_mass, m.density, m.embodied_carbon, m.recycling_ratio, m.onsite_recycling_ratio,
       m.company_recycling_ratio, m.landfilling_ratio
FROM (SELECT code, type, unnest(map_entries(layers)) AS l FROM ({_FIRST}) q) f
LEFT JOIN materials m ON m.material_name = f.l.key
WHERE NOT coalesce(m.no_mass, false)"""

CONSTRUCTION_LAYERS_SQL = f"""
SELECT code, type, material_name, known, thickness, density, embodied_carbon,
       embodied_carbon * thickness * density AS embodied_per_m2
FROM ({_LAYERS}) x"""

_ENVELOPE = f"""
WITH l AS (
  SELECT code, type, thickness,
         known AND thickness IS NOT NULL AND density IS NOT NULL AND embodied_carbon IS NOT NULL
           AND recycling_ratio IS NOT NULL AND onsite_recycling_ratio IS NOT NULL
           AND company_recycling_ratio IS NOT NULL AND landfilling_ratio IS NOT NULL AS ok,
         embodied_carbon * (thickness * density) AS embodied,
         {_EOL.format(m='(thickness * density)')} AS eol
  FROM ({_LAYERS}) x),
s AS (SELECT code, type, sum(thickness) AS thickness, sum(embodied) AS embodied, sum(eol) AS eol,
             bool_and(ok) AS complete FROM l GROUP BY code, type),
b AS (SELECT code, type FROM ({_FIRST}) f {{where}})
SELECT b.code, b.type, coalesce(s.thickness, 0.0) AS thickness,
       CASE WHEN coalesce(s.complete, true) THEN coalesce(s.embodied, 0.0) END AS embodied_per_m2,
       CASE WHEN coalesce(s.complete, true) THEN coalesce(s.eol, 0.0) END AS eol_per_m2,
       coalesce(s.complete, true) AS complete
FROM b LEFT JOIN s ON s.code = b.code AND s.type = b.type"""

ENVELOPE_FACTORS_SQL = _ENVELOPE.format(where="")

OPENING_FACTORS_SQL = f"""
WITH w AS ({_ENVELOPE.format(where="WHERE type = 'OutdoorsWall'")}),
p AS (SELECT w.code, t.opening_type, w.thickness AS wall_thickness
      FROM w, (VALUES ('Window'), ('Skylight')) t(opening_type))
SELECT p.code, p.opening_type, g.glazing_key IS NOT NULL AS found, p.wall_thickness,
       g.embodied_carbon AS embodied_per_m2,
       CASE WHEN g.glazing_key IS NOT NULL THEN {_EOL.format(m='(p.wall_thickness * 2579.0)')} END AS eol_per_m2
FROM p LEFT JOIN glazing g ON g.glazing_key = p.opening_type || '_' || p.code"""

MATERIAL_EOL_FACTORS_SQL = """
SELECT material_name, CAST(4.3577325 AS DOUBLE) AS demolition,
       recycling_ratio * (onsite_recycling_ratio * 2.0576313 * 1.0) AS onsite,
       recycling_ratio * (company_recycling_ratio * 0.6189555 * 1.0) AS company,
       landfilling_ratio * 15.7364044 * 1.0 AS landfill,
       4.3577325 + recycling_ratio * (onsite_recycling_ratio * 2.0576313)
         + recycling_ratio * (company_recycling_ratio * 0.6189555) + landfilling_ratio * 15.7364044 AS total
FROM materials WHERE NOT no_mass"""

GLAZING_KEYS_SQL = """
WITH k AS (
  SELECT glazing_key, type, period_of_construction, climate_zone,
         CASE WHEN strpos(glazing_key, '_') > 0 THEN substr(glazing_key, 1, strpos(glazing_key, '_') - 1)
              ELSE glazing_key END AS key_type,
         CASE WHEN strpos(glazing_key, '_') > 0 THEN substr(glazing_key, strpos(glazing_key, '_') + 1) END AS key_code
  FROM glazing)
SELECT glazing_key, key_type, key_code,
       coalesce(key_type = type AND key_code = period_of_construction || '_' || climate_zone, false) AS consistent
FROM k"""

CATALOGUE_GAPS_SQL = f"""
WITH e AS (SELECT e.key AS surface_type, e.value.opaque_surface_name AS code
           FROM (SELECT unnest(map_entries(constructions)) AS e FROM archetypes) a),
c AS (SELECT 'construction' AS kind, surface_type || '|' || code AS item, count(*) AS n FROM e
      WHERE code IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM constructions k WHERE k.code = e.code AND k.type = e.surface_type)
      GROUP BY ALL),
l AS (SELECT unnest(map_keys(layers)) AS material_name FROM constructions),
m AS (SELECT 'material' AS kind, material_name AS item, count(*) AS n FROM l
      WHERE material_name NOT IN (SELECT material_name FROM materials) GROUP BY ALL),
w AS (SELECT code, count(*) AS n FROM constructions WHERE type = 'OutdoorsWall' GROUP BY code),
g AS (SELECT 'window' AS kind, code AS item, n FROM w WHERE 'Window_' || code NOT IN (SELECT glazing_key FROM glazing)
      UNION ALL
      SELECT 'skylight', code, n FROM w WHERE 'Skylight_' || code NOT IN (SELECT glazing_key FROM glazing))
SELECT kind, item, CAST(n AS BIGINT) AS n FROM c
UNION ALL SELECT kind, item, CAST(n AS BIGINT) FROM m
UNION ALL SELECT kind, item, CAST(n AS BIGINT) FROM g"""

MAP_FUNCTION_SQL = """
WITH f AS (SELECT function, count(*) AS n_footprints FROM footprints GROUP BY function),
h AS (SELECT from_label, min(to_label) AS to_label FROM use_mapping WHERE mapping = 'use_to_hub' GROUP BY from_label),
c AS (SELECT from_label, min(to_label) AS to_label FROM use_mapping WHERE mapping = 'hub_to_catalogue'
      GROUP BY from_label)
SELECT f.function, f.n_footprints, h.to_label AS hub_function, c.to_label AS catalogue_function
FROM f LEFT JOIN h ON h.from_label = f.function LEFT JOIN c ON c.from_label = h.to_label"""

MACHINE_EMISSIONS_SQL = """
SELECT equipment_id, name, work_efficiency_rate * energy_consumption_rate * emission_factor AS emission
FROM equipment WHERE kind = 'machine'"""

VEHICLE_EMISSIONS_SQL = """
SELECT equipment_id, name, fuel_consumption_rate * carbon_emission_factor AS emission
FROM equipment WHERE kind = 'vehicle'"""

"""Request validation, de-duplication, manifest and assessment against plain-Python statements."""

from __future__ import annotations

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import request_rules as RR
from urbancarbon.operators import assessment as A
from urbancarbon.operators import report as P
from urbancarbon.operators import requests as R
from urbancarbon.plans import requests as Q


def _python_checks(root):
    rows = duckdb.connect().execute(
        f"select request_id, payload, export_format from '{root}/requests.parquet'").fetchall()
    return {rid: RR.check(payload, fmt) for rid, payload, fmt in rows}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stages_and_features_match_python(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    expected = _python_checks(root)
    parsed = Q.parsed_requests(spark, root)
    stages = {r.request_id: r.stage for r in parsed.select("request_id", "stage").collect()}
    assert stages == {k: v[0] for k, v in expected.items()}
    feats = R.accepted_features(parsed).collect()
    want = sorted((rid, pos, *f[:6], f[6]) for rid, (st, fs) in expected.items() if st is None
                  for pos, f in enumerate(fs))
    got = sorted((r.request_id, r.feature_pos, r.feature_id, r.name, r.address, r.function, r.height,
                  r.year_of_construction, r.geometry_type) for r in feats)
    assert got == want
    coords = {(r.request_id, r.feature_pos): r.coordinates for r in feats}
    for rid, (st, fs) in expected.items():
        if st is None:
            for pos, f in enumerate(fs):
                assert coords[(rid, pos)] == f[7]


def _request_frame(spark, payloads):
    rows = [(i, f"2026-01-0{1 + i % 9} 00:00:00", p, fmt) for i, (p, fmt) in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id long, received_at string, payload string, export_format string") \
        .withColumn("received_at", F.to_timestamp("received_at"))


def _feature(fid=1, height=10.0, year=1990, function="Residential", extra=None, coords=None):
    props = {"name": "B", "address": "1 rue X", "function": function, "height": height, "year_of_construction": year}
    props.update(extra or {})
    ring = coords or [[-72.5, 46.3], [-72.4999, 46.3], [-72.4999, 46.3001], [-72.5, 46.3001], [-72.5, 46.3]]
    return {"type": "Feature", "id": fid, "geometry": {"type": "Polygon", "coordinates": [ring]}, "properties": props}


def test_odd_payload_cases(spark):
    good = {"type": "FeatureCollection", "features": [_feature()]}
    cases = [
        (json.dumps(good), None, None),
        ("﻿" + json.dumps(good, indent=2), "CSV ", None),
        (json.dumps(good) + " trailing", None, "parse"),
        ('{"type": "FeatureCollection", "features": [', None, "parse"),
        ("not json at all", None, "parse"),
        (json.dumps({"type": "FeatureCollection", "features": [_feature(height="12.5")]}), None, None),
        (json.dumps({"type": "FeatureCollection", "features": [_feature(height="high")]}), None, "schema"),
        (json.dumps({"type": "FeatureCollection", "features": [_feature(year=1990.5)]}), None, "schema"),
        (json.dumps({"type": "FeatureCollection", "features": [_feature(extra={"x": 1})]}), None, "schema"),
        (json.dumps({"type": "FeatureCollection", "features": [_feature(fid="7")]}), None, "schema"),
        (json.dumps({"type": "FeatureCollection", "features": [], "extra": 1}), None, "schema"),
        (json.dumps({"type": "FeatureCollection", "features": []}), None, None),
        (json.dumps({"type": "FeatureCollection", "features": [_feature()]}), "xlsx", "format"),
        (json.dumps([1, 2]), None, "schema"),
    ]
    df = _request_frame(spark, [(p, f) for p, f, _ in cases])
    got = {r.request_id: r.stage for r in R.parse_requests(df).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(cases)}
    for i, (p, f, _) in enumerate(cases):
        assert RR.check(p, f)[0] == got[i]


def test_fingerprint_ignores_layout_but_not_content(spark):
    base = {"type": "FeatureCollection", "features": [_feature(height=12.5), _feature(fid=2)]}
    same = json.dumps(base, indent=4, sort_keys=True)
    as_text = json.loads(json.dumps(base))
    as_text["features"][0]["properties"]["height"] = "12.5"
    swapped = {"type": "FeatureCollection", "features": list(reversed(base["features"]))}
    upper = json.loads(json.dumps(base))
    upper["features"][0]["properties"]["name"] = "b"
    payloads = [json.dumps(base), "﻿" + same, json.dumps(as_text), json.dumps(swapped), json.dumps(upper)]
    acc = R.accepted_requests(R.parse_requests(_request_frame(spark, [(p, None) for p in payloads])))
    fp = {r.request_id: r.fingerprint for r in acc.collect()}
    assert fp[0] == fp[1] == fp[2]
    assert len({fp[0], fp[3], fp[4]}) == 3
    assert all(len(v) == 64 for v in fp.values())
    d = {r.first_request_id: (r.n_arrivals, r.n_features) for r in R.dedupe_requests(acc).collect()}
    assert d == {0: (3, 2), 3: (1, 2), 4: (1, 2)}


def test_manifest_rerun_adds_nothing(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = os.path.join(scratch_dir, "store")
    first = Q.run_manifest(spark, root, store).collect()
    again = Q.run_manifest(spark, root, store).collect()
    assert sorted(first) == sorted(again)
    dedupe = {r.fingerprint: r.first_request_id for r in Q.dedupe_requests(spark, root).collect()}
    assert {r.fingerprint: r.first_request_id for r in first} == dedupe
    for r in first:
        assert r.report_name == f"emissions_report_{r.fingerprint[:12]}.csv"
    statuses = Q.assess_incremental(spark, root, store).select("status").distinct().collect()
    assert [r.status for r in statuses] == ["reused"]


def test_incremental_equals_full_assessment(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    full = {(r.request_id, r.feature_pos): tuple(r[m] for m in A.METRICS)
            for r in Q.assess_buildings(spark, root).collect()}
    inc = Q.assess_incremental(spark, root, os.path.join(scratch_dir, "store")).collect()
    assert {(r.request_id, r.feature_pos): tuple(r[m] for m in A.METRICS) for r in inc} == full
    new = [r for r in inc if r.status == "new"]
    assert len({r.fingerprint for r in new}) == len({r.fingerprint for r in inc})


def test_assessment_of_a_box_by_hand(spark):
    """A 10 m x 20 m box, 6 m high, against a one-layer catalogue."""
    deg = A.METRES_PER_DEGREE
    lat0 = 0.0
    ring = [[0.0, lat0], [10 / deg, lat0], [10 / deg, 20 / deg], [0.0, 20 / deg], [0.0, lat0]]
    feats = spark.createDataFrame([(1, 0, "Home", 6.0, 1990, [ring])],
                                  "request_id long, feature_pos int, function string, height double, "
                                  "year_of_construction int, coordinates array<array<array<double>>>")
    mapping = spark.createDataFrame([("use_to_hub", "Home", "residential"),
                                     ("hub_to_catalogue", "residential", "Apt")],
                                    "mapping string, from_label string, to_label string")
    cons = {s: {"opaque_surface_name": "C"} for s in (A.WALL, A.ROOF, A.GROUND)}
    arch = spark.createDataFrame([(0, "Apt", "1981_1990", "6", cons)],
                                 "archetype_pos long, function string, period_of_construction string, "
                                 "climate_zone string, constructions map<string, struct<opaque_surface_name: string>>")
    constructions = spark.createDataFrame([(i, "C", s, {"Brick": 0.5, "virtual_no_mass_1": 0.0})
                                           for i, s in enumerate((A.WALL, A.ROOF, A.GROUND))],
                                          "construction_pos long, code string, type string, layers map<string,double>")
    materials = spark.createDataFrame(
        [("Brick", False, 2.0, 3.0, 0.5, 0.5, 0.5, 0.25), ("virtual_no_mass_1", True, None, None, None, None, None,
                                                            None)],
        "material_name string, no_mass boolean, density double, embodied_carbon double, recycling_ratio double, "
        "onsite_recycling_ratio double, company_recycling_ratio double, landfilling_ratio double")
    glazing = spark.createDataFrame([("Window_C", 4.0, 0.5, 0.5, 0.5, 0.25)],
                                    "glazing_key string, embodied_carbon double, recycling_ratio double, "
                                    "onsite_recycling_ratio double, company_recycling_ratio double, "
                                    "landfilling_ratio double")
    params = A.AssessmentParameters(window_ratios=A.WindowRatios(wall=0.25, roof=0.0))
    r = A.assess_buildings(feats, mapping, arch, constructions, materials, glazing, params).collect()[0]
    wall = 60.0 * 6.0
    opaque = wall * 0.75 + 200.0 + 200.0
    assert r.reason is None
    assert r.envelope_embodied_emissions == pytest.approx(opaque * 0.5 * 2.0 * 3.0, rel=1e-6)
    assert r.opening_embodied_emissions == pytest.approx(wall * 0.25 * 4.0, rel=1e-6)

    def eol(m):
        return 4.3577325 * m + 0.5 * 0.5 * 2.0576313 * m + 0.5 * 0.5 * 0.6189555 * m + 0.25 * 15.7364044 * m

    assert r.envelope_end_of_life_emissions == pytest.approx(eol(opaque * 0.5 * 2.0), rel=1e-6)
    assert r.opening_end_of_life_emissions == pytest.approx(eol(wall * 0.25 * 0.5 * 2579.0), rel=1e-6)
    assert r.component_embodied_emissions == pytest.approx(
        r.envelope_embodied_emissions + r.opening_embodied_emissions)


def test_report_totals_count_each_part(spark):
    rows = [(1, 0, 7, "a", "b", "c", 1.0, 2000, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)]
    cols = ("request_id long, feature_pos int, feature_id long, name string, address string, function string, "
            "height double, year_of_construction int, " + ", ".join(f"{m} double" for m in A.METRICS))
    res = spark.createDataFrame(rows, cols)
    rep = {r.feature_id: r for r in P.emissions_report(res).collect()}
    assert (rep["7"].total_embodied_emissions, rep["7"].total_end_of_life_emissions,
            rep["7"].total_lca_emissions) == (6.0, 15.0, 21.0)
    assert rep["TOTAL"].total_lca_emissions == 21.0 and rep["TOTAL"].building_index is None
    net = {r.feature_id: r for r in P.emissions_report(res, totals="net").collect()}
    assert net["7"].total_lca_emissions == 12.0
    doc = P.emissions_json(res).collect()[0]
    assert list(json.loads(doc.emissions)[0]) == A.METRICS


def test_request_totals_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    per_building = Q.assess_buildings(spark, root).collect()
    totals = {r.request_id: r for r in Q.request_emission_totals(spark, root).collect()}
    for rid, t in totals.items():
        mine = [b for b in per_building if b.request_id == rid]
        assert t.n_buildings == len(mine)
        assert t.n_failed == sum(1 for b in mine if b.reason is not None)
        for m in A.METRICS:
            assert t[m] == pytest.approx(sum(b[m] for b in mine if b[m] is not None), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reject_and_ingest_match_duckdb(spark, data_dir, which):
    from table_checks import assert_matches_sql
    from urbancarbon.operators import requests_sql

    root = os.path.join(data_dir, which)
    assert_matches_sql(Q.reject_requests(spark, root), root, requests_sql.REJECT_REQUESTS_SQL)
    assert_matches_sql(Q.ingest_requests(spark, root), root, requests_sql.INGEST_REQUESTS_SQL)
    assert_matches_sql(Q.request_archetypes(spark, root), root, requests_sql.REQUEST_ARCHETYPES_SQL)


FEATURE = ('{"type":"Feature","id":1,"geometry":{"type":"Polygon","coordinates":[[[1.5,2],[3,4]]]},"properties":'
           '{"name":"a","address":"b","function":"c","height":"3","year_of_construction":2000}}')
BODY = '{"type":"FeatureCollection","features":[%s]}'


def _requests(spark, payloads):
    """Made-up requests, one per payload."""
    return spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)],
                                 "request_id long, export_format string, payload string")


def test_text_after_the_json_value_is_refused(spark):
    whole = BODY % FEATURE
    refused = [whole + ' {"a":1}', whole + "}", whole + " junk}", whole + " ", "123 abc", "", whole[:-3],
               '1,"x"],[1', whole.replace('"a"', "'a'"), whole.replace("1.5", "NaN")]
    accepted = [whole, f" \n{whole}\t", "﻿" + whole, BODY % ""]
    stages = {r.request_id: r.stage for r in R.parse_requests(_requests(spark, refused + accepted)).collect()}
    assert [stages[i] for i in range(len(stages))] == ["parse"] * len(refused) + [None] * len(accepted)


def test_a_payload_of_150_megabytes_is_accepted(spark):
    n = 850_000
    row = R.parse_requests(_requests(spark, [BODY % ",".join([FEATURE] * n)])).selectExpr(
        "stage", "size(features) AS n", "length(payload) AS size").first()
    assert row.size > 150_000_000 and (row.stage, row.n) == (None, n)


def test_every_broken_field_is_listed(spark):
    from urbancarbon.operators.request_errors import request_field_errors

    bad = json.loads(FEATURE)
    bad["id"], bad["extra"], bad["geometry"]["coordinates"] = "1", 1, [[1]]
    del bad["properties"]["name"]
    bad["properties"]["height"] = None
    payload = json.dumps({"type": 1, "features": [json.loads(FEATURE), bad, 5]})
    rows = request_field_errors(_requests(spark, [payload, "[]", BODY % FEATURE])).collect()
    assert sorted(map(tuple, rows)) == [
        (0, "features.1.extra", "unknown"), (0, "features.1.geometry.coordinates", "type"), (0, "features.1.id", "type"),
        (0, "features.1.properties.height", "type"), (0, "features.1.properties.name", "missing"), (0, "features.2", "type"),
        (0, "type", "type"), (1, "", "type")]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_field_errors_cover_exactly_the_refused_requests(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    refused = {r.request_id for r in Q.reject_requests(spark, root).where("stage = 'schema'").collect()}
    assert refused and {r.request_id for r in Q.request_field_errors(spark, root).collect()} == refused


def test_requests_without_buildings_stay_in_the_results(spark, sf001):
    parsed = Q.parsed_requests(spark, sf001).where("stage IS NULL")
    empty = {r.request_id for r in parsed.where("size(features) = 0").collect()}
    written = {r.request_id: r.emissions for r in Q.write_emissions_json(spark, sf001).collect()}
    totals = {r.request_id: r for r in Q.request_emission_totals(spark, sf001).collect()}
    assert empty and len(written) == len(totals) == parsed.count()
    assert all(written[i] == "[]" and totals[i].n_buildings == 0 and totals[i].reasons == [] for i in empty)


def test_saved_results_count_only_for_the_same_parameters(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    plain = A.DEFAULT_PARAMETERS
    glassy = A.AssessmentParameters(window_ratios=A.WindowRatios(wall=0.8, roof=0.0))

    def run(params):
        rows = Q.assess_incremental(spark, sf0001, store, params).collect()
        return {r.status for r in rows}, sum(r.opening_embodied_emissions or 0 for r in rows), len(rows)

    first, changed, again = run(plain), run(glassy), run(plain)
    assert "new" in first[0] and "new" in changed[0] and again[0] == {"reused"}
    assert changed[1] > 1.5 * first[1] > 0 and again[1] == pytest.approx(first[1])
    assert first[2] == changed[2] == again[2]


def test_report_files_hold_the_report_in_order(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    files = Q.emissions_report_files(spark, sf0001, out)
    report = Q.emissions_report(spark, sf0001)
    assert files.schema == report.schema and files.count() == report.count() > 0
    key = lambda r: (r.request_id, r.building_index is None, r.building_index or 0)
    for one, other in zip(sorted(files.collect(), key=key), sorted(report.collect(), key=key)):
        assert (one.request_id, one.feature_id, one.name or None) == (other.request_id, other.feature_id, other.name or None)
        assert one.total_lca_emissions == pytest.approx(other.total_lca_emissions, rel=1e-9)
    for name in os.listdir(out):
        if name.endswith(".csv"):
            rows = spark.read.option("header", True).csv(os.path.join(out, name)).coalesce(1).collect()
            places = [(int(r.request_id), r.feature_id == "TOTAL", int(r.building_index or 0)) for r in rows]
            assert places == sorted(places)

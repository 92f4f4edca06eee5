"""Sources: GeoJSON collections and Windows-1252 census files read back exactly."""

from __future__ import annotations

import json
import os

import pytest

from urbancarbon.sources.census import read_census
from urbancarbon.sources.collection import read_geojson
from urbancarbon.sources.tables import read_table


def test_geojson_collection_round_trip(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = read_table(spark, root, "footprints").select("fid", "geometry", "function").collect()
    feats = []
    for r in rows:
        if r.geometry is None:
            continue
        single = len(r.geometry) == 1
        geometry = {"type": "Polygon" if single else "MultiPolygon",
                    "coordinates": r.geometry[0] if single else r.geometry}
        feats.append({"type": "Feature", "id": r.fid, "geometry": geometry, "properties": {"function": r.function}})
    folder = os.path.join(scratch_dir, "geojson")
    os.makedirs(folder)
    with open(os.path.join(folder, "layer.geojson"), "w", encoding="utf-8") as fh:
        json.dump({"type": "FeatureCollection", "features": feats}, fh, indent=2)
    back = {r.id: r for r in read_geojson(spark, folder).collect()}
    assert len(back) == len(feats)
    for pos, f in enumerate(feats):
        got = back[f["id"]]
        assert got.feature_pos == pos
        want = [f["geometry"]["coordinates"]] if f["geometry"]["type"] == "Polygon" else f["geometry"]["coordinates"]
        assert [[[list(p) for p in ring] for ring in part] for part in got.geometry] == want
        assert got.properties.get("function") == f["properties"]["function"]


def test_census_in_windows_code_page(spark, scratch_dir):
    # Made-up census lines in Windows-1252, with curly quotes and an en dash (bytes 0x80-0x9F).
    text = "ALT_GEO_CODE,CHARACTERISTIC_NAME,C1_COUNT_TOTAL\nH2X,“Total” – private dwellings,12\nH2Y,Row house,3\n"
    path = os.path.join(scratch_dir, "census.csv")
    with open(path, "wb") as fh:
        fh.write(text.encode("cp1252"))
    rows = read_census(spark, path).orderBy("ALT_GEO_CODE").collect()
    assert rows[0].CHARACTERISTIC_NAME == "“Total” – private dwellings"
    assert rows[1].CHARACTERISTIC_NAME == "Row house" and rows[1].C1_COUNT_TOTAL == "3"


def test_written_layers_and_tables_keep_their_values(spark, sf0001, scratch_dir):
    """Features per folder, the comparison's headings, and added and dropped fields."""
    from urbancarbon.operators import layers as L
    from urbancarbon.plans import validation as V
    from urbancarbon.sources import layers as S
    from urbancarbon.sources.tables import read_table

    zones = read_table(spark, sf0001, "districts")
    path = S.write_per_feature(zones, "zone_id", os.path.join(scratch_dir, "zones"))
    back = {r.zone_id: (r.name, r.geometry) for r in spark.read.parquet(path).collect()}
    assert back == {r.zone_id: (r.name, r.geometry) for r in zones.collect()}
    assert sorted(d for d in os.listdir(path) if "=" in d) == sorted(f"zone_id={i}" for i in back)

    table = V.comparison_table(spark, sf0001, os.path.join(scratch_dir, "comparison"))
    written = spark.read.option("header", True).csv(os.path.join(scratch_dir, "comparison"))
    assert written.columns == ["Code", "Cleaned Units", "Census Units", "Units Difference", "Cleaned Total Area",
                               "Cleaned Total Area (with proxy)", "Census Total Area"]
    areas = {r.code: r.area_by_height for r in table.collect()}
    assert {r["Code"] or "": float(r["Cleaned Total Area"]) for r in written.collect()} == areas

    added = L.add_field(zones, "score")
    assert dict(added.dtypes)["score"] == "double" and added.where("score IS NOT NULL").count() == 0
    assert L.drop_field(added, "score").columns == zones.columns
    with pytest.raises(ValueError):
        L.add_field(zones, "NAME")

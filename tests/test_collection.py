"""GeoJSON collections read in byte ranges: every feature once, wherever the file is divided."""

from __future__ import annotations

import json
import os
import random

import pytest

from urbancarbon.plans import layers as P
from urbancarbon.sources import collection as C

# Made-up labels that look like the structure around them.
LABELS = [None, "", "a\"b", "\\", "\\\\\"", "}]}", '{"type": "Feature"', "},{", "[{", "é日本🙂", "line\nbreak\t", '","', "\\\"},{\"type\":\"Feature\",\"id\":1}", "1,2", " "]


def collection(rng: random.Random, ascii_only: bool, blanks: str, rows: int) -> tuple[str, list[dict]]:
    def feature(i: int) -> dict:
        kind = rng.choice(["Polygon", "MultiPolygon"])
        ring = [[rng.random() * 1e6, -0.1], [2e-7, 3.0], [1.0, 5], [0.5, 0.25]]
        return {"type": "Feature", "id": i, "properties": {"label": rng.choice(LABELS), "more": rng.choice(LABELS)}, "geometry": rng.choice([None, {"type": kind, "coordinates": [ring] if kind == "Polygon" else [[ring, ring], [ring]]}])}

    features = [feature(i) for i in range(rows)]
    whole = {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "x,{"}}, "bbox": [1, 2], "features": features, "last": {"a": {"b": [{}]}}}
    text = json.dumps(whole, ensure_ascii=ascii_only, indent=blanks or None)
    return text, features


@pytest.mark.parametrize("blanks", ["", " ", "\t \n"])
def test_every_range_size_gives_every_feature_once(tmp_path, monkeypatch, blanks):
    rng = random.Random(len(blanks))
    for rows, ascii_only in ((0, True), (1, False), (12, False), (12, True)):
        text, features = collection(rng, ascii_only, blanks, rows)
        path = tmp_path / f"{rows}{ascii_only}.json"
        path.write_text(text, encoding="utf-8")
        size = path.stat().st_size
        for chunk in (7, 64, 1 << 20):
            monkeypatch.setattr(C, "CHUNK_BYTES", chunk)
            for range_bytes in {1, 3, 17, 101, size - 1, size, size + 1} if chunk > 7 else {29}:
                if range_bytes < 3 and blanks:
                    continue
                ranges = C.byte_ranges(str(path), max(1, range_bytes))
                found = [row for part in C.locate(ranges, [C.survey(part) for part in ranges]) for row in C.features_of(part)]
                assert [position for position, _ in found] == list(range(rows))
                assert [json.loads(feature) for _, feature in found] == features


def test_layer_file_read_by_many_tasks(spark, data_dir, scratch_dir):
    for name in ("sf0.01", "odd"):
        root = os.path.join(data_dir, name)
        read = P.read_layer(spark, root, range_bytes=1000)
        assert read.rdd.getNumPartitions() > 4
        table = spark.read.parquet(f"{root}/land_use.parquet").select(*read.columns)
        assert read.schema == table.schema
        assert sorted(read.collect(), key=lambda r: r.fid) == sorted(table.collect(), key=lambda r: r.fid)


def test_odd_layers_survive_a_collection_file(spark, scratch_dir):
    ring = [[0.1, 1e-12], [1e300, 2.0], [3.3333333333333335, 4.0]]
    rows = [(i, [[ring]] if i % 3 else None, label, LABELS[-i]) for i, label in enumerate(LABELS)]
    layer = spark.createDataFrame(rows, "fid long, geometry array<array<array<array<double>>>>, label string, more string")
    for name, some in (("all", layer), ("none", layer.limit(0))):
        path = C.write_collection(some.repartition(3), f"{scratch_dir}/{name}")
        back = C.read_layer(spark, path, "label string, more string", 100)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, some.select(*back.columns).collect()))
    assert len(C.data_files(f"{scratch_dir}/all")) == 1


def test_several_files_keep_their_own_order(spark, tmp_path):
    rng = random.Random(9)
    want = {}
    for name in ("a", "b"):
        text, features = collection(rng, False, " ", 9)
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")
        want |= {(f"{name}.json", i): f["properties"] for i, f in enumerate(features)}
    rows = C.read_geojson(spark, str(tmp_path), range_bytes=500).collect()
    assert {(os.path.basename(r.path), r.feature_pos): r.properties for r in rows} == want

"""Layers stored by location, shared ground and the two tables of plain edits."""

from __future__ import annotations

import os

import pytest

from jts_geometry import Jts, bbox, boxes_meet
from table_checks import assert_matches_sql
from urbancarbon.operators import census_sql, layers_sql
from urbancarbon.plans import layers, spatial, validation
from urbancarbon.sources import location_store as store
from urbancarbon.sources.tables import read_table


def test_a_district_comes_from_few_files(spark, data_dir, scratch_dir):
    for name in ("sf0.001", "odd"):
        root, path = os.path.join(data_dir, name), os.path.join(scratch_dir, name)
        found = spatial.layer_by_location(spark, root, output=path)
        table = read_table(spark, root, "footprints")
        assert found.schema == table.schema
        rows = {r.fid: r for r in found.collect()}
        stored = {r.fid: r for r in table.collect()}
        assert spark.read.parquet(f"{path}/features").count() == len(stored)
        assert all(stored[fid] == row for fid, row in rows.items())
        jts = Jts(spark)
        district = next(r.geometry for r in read_table(spark, root, "districts").where("zone_id = 2").collect())
        shape, box = jts.geometry(district), bbox(district)
        for fid, row in stored.items():
            own = jts.geometry(row.geometry)
            if own is not None:
                assert (fid in rows) == (boxes_meet(bbox(row.geometry), box) and own.intersects(shape)), fid
        near = store.files_near(spark, path, box)
        assert 0 < len(near) < spark.read.parquet(f"{path}/bounds").count() / 2
        everything = store.read_near(spark, path, (-1e9, -1e9, 1e9, 1e9))
        assert everything.count() == sum(bool(r.geometry) for r in stored.values())


def test_overlapping_footprints_match_jts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = {(r.fid, r.other_fid): r for r in spatial.overlapping_footprints(spark, root).collect()}
    jts = Jts(spark)
    kept = {r.fid for r in layers.dedupe_geometries(spark, root).collect()}
    shapes = {r.fid: (jts.geometry(r.geometry), bbox(r.geometry)) for r in read_table(spark, root, "footprints").collect() if r.fid in kept}
    order, checked = sorted(f for f, (g, b) in shapes.items() if g is not None and b is not None), 0
    for i, a in enumerate(order):
        for b in order[i + 1 :]:
            if boxes_meet(shapes[a][1], shapes[b][1]):
                area = shapes[a][0].intersection(shapes[b][0]).getArea()
                assert ((a, b) in found) == (area >= 1e-6)
                if area >= 1e-6:
                    checked += 1
                    assert found[a, b].shared_area == pytest.approx(area, rel=1e-6, abs=1e-7)
                    assert found[a, b].share == pytest.approx(area / min(shapes[a][0].getArea(), shapes[b][0].getArea()), rel=1e-6)
    assert all(a < b for a, b in found) and checked >= 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_uses_by_code_and_edited_fields_match_sql(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    assert_matches_sql(validation.align_to_codes(spark, root), root, census_sql.USES_BY_CODE_SQL)
    assert_matches_sql(layers.edit_fields(spark, root), root, layers_sql.EDIT_FIELDS_SQL)

"""Repair and the cleaning pipelines: validity, idempotence and the invariants of the clean layer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jts_geometry import Jts
from urbancarbon.functions import geometry as G
from urbancarbon.functions import overlay as O
from urbancarbon.plans import spatial as P
from urbancarbon.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_clean_city_invariants(spark, root):
    out = P.clean_city(spark, root).cache()
    rows = out.collect()
    assert all(r.area >= 15.0 for r in rows)
    # De-duplication runs before parts are exploded, so each piece keeps one row per part.
    assert len({(r.parcel_fid, r.zone, r.part_index) for r in rows}) == len(rows)
    # Parcels are cut as point sets (even-odd rule), so compare with that area, not the shoelace sum.
    parcels = {r.fid: O.overlay_area(r.geometry) for r in read_table(spark, root, "parcels").select(
        "fid", "geometry").collect()}
    by_parcel = {}
    for r in rows:
        by_parcel[(r.parcel_fid, r.zone)] = by_parcel.get((r.parcel_fid, r.zone), 0.0) + r.area
        assert 0 <= r.zone < 120
    for (p, _), a in by_parcel.items():
        assert a <= parcels[p] * (1 + 1e-9) + 1e-6


def test_clean_district_stays_inside_the_district(spark, root):
    jts = Jts(spark)
    district = [r.geometry for r in read_table(spark, root, "districts").where(
        F.col("zone_id") == P.DISTRICT_ZONE).collect()]
    boundary = jts.geometry(district[0]) if district and district[0] else None
    rows = P.clean_district(spark, root).collect()
    if boundary is None:
        assert rows == []
        return
    grown = boundary.buffer(1e-6)
    for r in rows:
        assert r.zone == 0 and r.area >= 15.0
        polys = ["(" + ", ".join("(" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + ")" for ring in part) + ")"
                 for part in r.geometry]
        assert jts.reader.read("MULTIPOLYGON (" + ", ".join(polys) + ")").isValid(), r.parcel_fid
        for part in r.geometry:
            for ring in part:
                for x, y in ring:
                    assert grown.covers(jts.reader.read(f"POINT ({x!r} {y!r})")), (r.parcel_fid, x, y)


def _square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def _jts(spark, geometry):
    parts = ["(" + ", ".join("(" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + ")" for ring in part) + ")" for part in geometry]
    return Jts(spark).reader.read("MULTIPOLYGON (" + ", ".join(parts) + ")")


def test_rings_that_only_clash_with_each_other_are_repaired(spark):
    """Made-up shapes: a hole across its shell, overlapping parts, a part inside a part, and two sound ones."""
    shapes = {
        1: [[_square(0.0, 0.0, 10.0), _square(8.0, 2.0, 4.0)]], 2: [[_square(0.0, 0.0, 10.0)], [_square(5.0, 5.0, 10.0)]],
        3: [[_square(0.0, 0.0, 10.0)], [_square(2.0, 2.0, 3.0)]], 4: [[_square(0.0, 0.0, 10.0), _square(2.0, 2.0, 3.0)]],
        5: [[_square(0.0, 0.0, 10.0)], [_square(20.0, 0.0, 10.0)]],
    }
    layer = spark.createDataFrame(list(shapes.items()), "fid bigint, geometry array<array<array<array<double>>>>")
    rows = {r.fid: r for r in P.repair_footprints(layer).collect()}
    assert {i: r.repaired for i, r in rows.items()} == {1: True, 2: True, 3: True, 4: False, 5: False}
    assert all(_jts(spark, r.geometry).isValid() for r in rows.values())
    assert rows[4].geometry == shapes[4] and rows[5].geometry == shapes[5]


def test_ring_start_is_ignored_where_a_ring_touches_itself(spark):
    """A ring that passes twice through its least point, written from every start and both ways."""
    ring = [[0.0, 0.0], [4.0, 1.0], [4.0, 2.0], [0.0, 0.0], [1.0, 4.0], [0.5, 5.0]]
    turns = [way[k:] + way[:k] for way in (ring, ring[::-1]) for k in range(len(ring))]
    rows = spark.createDataFrame([([[t + t[:1]]],) for t in turns], "geometry array<array<array<array<double>>>>")
    assert rows.select(G.canonical_geometry("geometry").alias("g")).distinct().count() == 1


def test_a_small_city_by_hand(spark):
    """One parcel with two buildings on it, two land-use zones that both meet it, and a boundary around all."""
    kind = "array<array<array<array<double>>>>"
    none = [f"CAST(NULL AS string) AS {c}" for c in P.FOOTPRINT_ATTRIBUTES if c != "address"]
    footprints = spark.createDataFrame([(7, [[_square(2.0, 2.0, 5.0)]], "a"), (3, [[_square(12.0, 2.0, 6.0)]], "b"), (9, [[_square(2.0, 12.0, 3.0)]], "c")],
                                       f"fid bigint, geometry {kind}, address string").selectExpr("*", *none)
    parcels = spark.createDataFrame([(1, [[_square(0.0, 0.0, 20.0)]], "lot", 5.0, "R")], f"fid bigint, geometry {kind}, lot_number string, assessed_value double, zoning string")
    land_use = spark.createDataFrame([(4, [[_square(-5.0, -5.0, 40.0)]], "Housing", "H"), (2, [[_square(10.0, -5.0, 40.0)]], "Shops", "S")],
                                     f"fid bigint, geometry {kind}, land_use string, use_code string")
    boundary = spark.createDataFrame([([[_square(-50.0, -50.0, 200.0)]],)], f"geometry {kind}")
    rows = P.clean_layers(footprints, parcels, land_use, boundary, zones=1).collect()
    # Of the three buildings the one of 9 square metres is dropped; each part of the cut parcel carries the least ids it meets.
    assert sorted(round(r.area, 6) for r in rows) == [25.0, 36.0]
    assert {(r.parcel_fid, r.lot_number, r.footprint_fid, r.address, r.land_use_fid, r.land_use) for r in rows} == {(1, "lot", 3, "b", 2, "Shops")}

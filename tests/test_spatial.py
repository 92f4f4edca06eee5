"""Spatial joins, coverage and clipping against JTS, plus the overlay routine on shapes with known answers."""

from __future__ import annotations

import math
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from jts_geometry import Jts, bbox, boxes_meet
from urbancarbon.functions import batches
from urbancarbon.functions import overlay as O
from urbancarbon.plans import spatial as P
from urbancarbon.sources.tables import read_table


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_overlay_known_areas():
    assert O.overlay_area([[_square(0, 0, 10, 10), _square(2, 2, 4, 4)]]) == 96
    assert O.overlay_area([[[[0, 0], [2, 2], [2, 0], [0, 2]]]]) == 2  # bow-tie read by the even-odd rule
    assert O.overlay_area([[_square(0, 0, 10, 10)]], [[[_square(5, 5, 15, 15)]], [[_square(-5, -5, 2, 2)]]]) == 29
    assert O.overlay_area([[_square(0, 0, 10, 10)]], [[[_square(0, 0, 10, 10)]], [[_square(0, 0, 10, 10)]]]) == 100
    assert O.overlay_area([[_square(0, 0, 10, 10)]], [[[_square(10, 0, 20, 10)]]]) == 0
    assert O.overlay_area([[[[0, 0], [4, 0], [0, 4]]]], None, (1, 1, 5, 5)) == pytest.approx(2.0)
    area, geom = O.overlay([[[[0, 0], [2, 2], [2, 0], [0, 2]]]])
    assert len(geom) == 2 and area == 2


def test_outline_holds_the_whole_area():
    """Rings that cross themselves many times, at the coordinates of a projected plane."""
    rng = random.Random(5)
    for n in [5, 8, 20, 60] * 20:
        ring = [[280000 + rng.random() * 3e4, 5020000 + rng.random() * 1e3] for _ in range(n)]
        area, geom = O.overlay([[ring + ring[:1]]])
        by_rings = sum(abs(O._signed_area(r)) * (1 if i == 0 else -1) for part in geom for i, r in enumerate(part))
        assert by_rings == pytest.approx(area, rel=1e-6)


def _rows(spark, root, table, *cols):
    return [tuple(r) for r in read_table(spark, root, table).select(*cols).collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _pairs_by_jts(jts, left, right):
    """(left fid, right fid) pairs that share a point, and the set of fids whose result is open."""
    lg = {f: (jts.geometry(g), bbox(g)) for f, g in left}
    rg = {f: (jts.geometry(g), bbox(g)) for f, g in right}
    open_l = {f for f, (g, b) in lg.items() if g is None and b is not None}
    open_r = {f for f, (g, b) in rg.items() if g is None and b is not None}
    pairs = set()
    for a, (ga, ba) in lg.items():
        for b, (gb, bb) in rg.items():
            if ga is not None and gb is not None and boxes_meet(ba, bb) and ga.intersects(gb):
                pairs.add((a, b))
    return pairs, open_l, open_r


def test_spatial_join_matches_jts(spark, root):
    jts = Jts(spark)
    fp = _rows(spark, root, "footprints", "fid", "geometry")
    lu = _rows(spark, root, "land_use", "fid", "geometry")
    want, open_f, open_l = _pairs_by_jts(jts, fp, lu)
    got = P.spatial_join(spark, root).collect()
    pairs = {(r.fid, r.land_use_fid) for r in got if r.land_use_fid is not None}
    keep = lambda p: p[0] not in open_f and p[1] not in open_l
    assert {p for p in pairs if keep(p)} == {p for p in want if keep(p)}
    assert sorted(r.fid for r in got if r.land_use_fid is None) == sorted(
        f for f, _ in fp if f not in {a for a, _ in pairs})
    outside = {r.fid for r in P.buildings_outside_land_use(spark, root).collect()}
    assert outside == {f for f, g in fp if bbox(g) is not None and f not in {a for a, _ in pairs}}


def test_footprints_per_parcel_and_coverage_match_jts(spark, root):
    jts = Jts(spark)
    parcels = _rows(spark, root, "parcels", "fid", "geometry")
    fp = _rows(spark, root, "footprints", "fid", "geometry")
    want, open_p, open_f = _pairs_by_jts(jts, parcels, fp)
    got = {r.parcel_fid: r for r in P.footprints_per_parcel(spark, root).collect()}
    assert set(got) == {f for f, _ in parcels}
    fgeo = {f: jts.geometry(g) for f, g in fp}
    pgeo = {f: jts.geometry(g) for f, g in parcels}
    cover = {r.parcel_fid: r for r in P.parcel_coverage(spark, root).collect()}
    open_boxes = [bbox(g) for f, g in fp if f in open_f]
    for p, g in parcels:
        mine = {b for a, b in want if a == p}
        if p in open_p or any(boxes_meet(bbox(g), ob) for ob in open_boxes):
            continue
        assert got[p].n_footprints == len(mine), p
        touch = sum(1 for b in mine if pgeo[p].intersection(fgeo[b]).getArea() <= 1e-7)
        assert got[p].n_touch_only == touch, p
        if pgeo[p] is not None:
            u = jts.union([fgeo[b] for b in mine])
            built = 0.0 if u is None else pgeo[p].intersection(u).getArea()
            assert cover[p].built_area == pytest.approx(built, rel=1e-7, abs=1e-6), p


def test_clip_by_zones_matches_jts(spark, root):
    """Each piece is its parcel cut by the union of the footprints of one id range."""
    from urbancarbon.operators import layers as L

    jts = Jts(spark)
    zones = 7
    fp = read_table(spark, root, "footprints")
    zone_of = {r.fid: r.zone for r in L.split_layer(fp.select("fid"), zones).collect()}
    fgeo = {f: (jts.geometry(g), bbox(g), g) for f, g in _rows(spark, root, "footprints", "fid", "geometry")}
    pieces = {(r.fid, r.zone): r.area for r in P.cut_by_zones(
        read_table(spark, root, "parcels").select("fid", "geometry"), fp.select("fid", "geometry"), zones).collect()}
    checked = 0
    for p, g in _rows(spark, root, "parcels", "fid", "geometry"):
        pg, pb = jts.geometry(g), bbox(g)
        if pb is None:
            assert not any(k[0] == p for k in pieces)
            continue
        near = [(f, v) for f, v in fgeo.items() if v[1] is not None and boxes_meet(pb, v[1])]
        if pg is None or any(v[0] is None for _, v in near):
            continue
        for z in range(zones):
            members = [v[0] for f, v in near if zone_of[f] == z]
            u = jts.union(members)
            want = 0.0 if u is None else pg.intersection(u).getArea()
            got = pieces.get((p, z), 0.0)
            assert got == pytest.approx(want, rel=1e-7, abs=1e-6), (p, z)
            checked += want > 0
    assert checked > 0


def test_district_and_land_use_stock_match_jts(spark, root):
    jts = Jts(spark)
    fp = _rows(spark, root, "footprints", "fid", "geometry")
    districts = _rows(spark, root, "districts", "zone_id", "geometry")
    want, open_f, open_d = _pairs_by_jts(jts, fp, districts)
    got = {r.zone_id: r for r in P.district_building_stock(spark, root).collect()}
    assert set(got) == {z for z, _ in districts}
    open_boxes = [bbox(g) for f, g in fp if f in open_f]
    for z, g in districts:
        if z in open_d or any(boxes_meet(bbox(g), b) for b in open_boxes):
            continue
        assert got[z].n_buildings == sum(1 for _, d in want if d == z), z
    lu = _rows(spark, root, "land_use", "fid", "geometry")
    pairs, open_f, open_l = _pairs_by_jts(jts, fp, lu)
    if not open_f and not open_l:
        labels = {f: r for f, r in _rows(spark, root, "land_use", "fid", "land_use")}
        stock = {r.land_use: r.n_buildings for r in P.land_use_building_stock(spark, root).collect()}
        expected = {}
        for a, b in pairs:
            expected.setdefault(labels[b], set()).add(a)
        assert stock == {k: len(v) for k, v in expected.items()}


def test_a_ring_of_many_vertices_is_repaired_quickly():
    """A made-up outline of 50,000 points with one crossing: every edge against every other would take gigabytes."""
    n = 50_000
    ring = [[1e3 * math.cos(2 * math.pi * i / n), 1e3 * math.sin(2 * math.pi * i / n)] for i in range(n)]
    ring[100], ring[101] = ring[101], ring[100]
    begin = time.monotonic()
    area, geometry = O.overlay([[ring]])
    assert time.monotonic() - begin < 30
    assert area == pytest.approx(math.pi * 1e6, rel=1e-6) and geometry


def test_sides_of_many_trapezoids_at_one_x():
    """The time follows the number of trapezoids: comparing each with all others would take many minutes here."""
    n = 50_000
    traps = [(0.0, 1.0, 2.0 * i, 2.0 * i, 2.0 * i + 1, 2.0 * i + 1) for i in range(n)]
    start = time.process_time()
    sides = O._vertical_sides(traps + [(1.0, 2.0, 0.0, 0.0, 1.0, 1.0)])
    assert time.process_time() - start < 60
    assert len(sides) == 2 * n and ((1.0, 2.0), (1.0, 3.0)) in sides and ((1.0, 0.0), (1.0, 1.0)) not in sides


def test_shared_areas_of_many_rows_are_those_of_single_ones():
    """Holes, several parts, overlapping clips, crossing edges and missing shapes, with and without a box."""
    rng = random.Random(3)

    def shape():
        if rng.random() < 0.1:
            return None
        return [[[[rng.uniform(0, 10), rng.uniform(0, 10)] for _ in range(rng.randint(3, 7))] for _ in range(rng.randint(1, 2))] for _ in range(rng.randint(1, 2))]

    kind = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
    subjects, clips = [shape() for _ in range(300)], [[shape() for _ in range(rng.randint(0, 3))] for _ in range(300)]
    sides = batches.Shapes(pa.array(subjects, kind)), batches.Shapes(pa.array(clips, pa.list_(kind)), lists=True)
    box = batches.Boxes(*(np.full(300, v) for v in (2.0, 3.0, 6.0, 8.0)))
    for window, got in ((None, batches.shared_areas(*sides)), ((2.0, 3.0, 6.0, 8.0), batches.shared_areas(*sides, box))):
        assert not got[1].any()
        assert got[0].tolist() == pytest.approx([O.overlay_area(s, c, window) for s, c in zip(subjects, clips, strict=True)], abs=1e-9)

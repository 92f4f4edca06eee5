"""Cutting polygons for whole batches: the shapes that row-by-row overlays give, without calling them for ordinary rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from urbancarbon.functions import outlines as U
from urbancarbon.functions import overlay as O

GEOMETRY = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


def _box(x, y, width, height):
    return [[x, y], [x + width, y], [x + width, y + height], [x, y + height], [x, y]]


def _layer(rng, count):
    """Turned rectangles at odd coordinates, some of them with a courtyard or a second part."""
    def one():
        x, y, slant = 280000 + 20 * rng.random(), 5020000 + 20 * rng.random(), rng.random()
        shell = [[px + slant * (py - y), py - slant * (px - x)] for px, py in _box(x, y, 8 + 4 * rng.random(), 9 + 4 * rng.random())]
        parts = [[shell]]
        if rng.random() < 0.3:
            middle = [sum(p[k] for p in shell[:4]) / 4 for k in (0, 1)]
            parts[0].append(_box(middle[0] - 1, middle[1] - 1, 2.0, 2.0))
        if rng.random() < 0.2:
            parts.append([_box(x + 30, y, 5.0, 5.0)])
        return parts

    return [one() for _ in range(count)]


def _points(geometry):
    return [p for part in geometry for ring in part for p in ring]


def test_batches_give_the_outlines_of_single_rows_without_calling_them(monkeypatch):
    rng = random.Random(3)
    subjects = [*_layer(rng, 300), None, []]
    clips = [_layer(rng, rng.choice([1, 2, 4])) for _ in subjects]
    windows = [[280005.0, 5020003.0, 280015.0, 5020018.0] for _ in subjects]
    for cut in ((None, None), (clips, None), (None, windows), (clips, windows)):
        want = [(0.0, None) if s is None else O.overlay(s, *(v[i] if v else None for v in cut)) for i, s in enumerate(subjects)]
        with monkeypatch.context() as patch:
            patch.setattr(O, "trapezoids", None)
            areas, geometries = U.overlays(pa.array(subjects, GEOMETRY), *(v and pa.array(v, t) for v, t in zip(cut, (pa.list_(GEOMETRY), pa.list_(pa.float64())))))
        assert areas.tolist() == pytest.approx([a for a, _ in want])
        for got, (_, wanted) in zip(geometries.to_pylist(), want, strict=True):
            assert (got is None) == (wanted is None)
            assert [[len(r) for r in p] for p in got or []] == [[len(r) for r in p] for p in wanted or []]
            assert [c for p in _points(got or []) for c in p] == pytest.approx([c for p in _points(wanted or []) for c in p], abs=1e-6)


def test_shapes_that_touch_themselves_and_points_without_coordinates():
    pinched = [[_box(0.0, 0.0, 2.0, 2.0)], [_box(2.0, 2.0, 2.0, 2.0)]]
    gap = [[[[0.0, 0.0], [4.0, 0.0], None, [4.0, 4.0], [0.0, 4.0]]]]
    areas, geometries = U.overlays(pa.array([pinched, gap], GEOMETRY))
    assert areas.tolist() == [8.0, 16.0]
    assert geometries.to_pylist() == [O.overlay(pinched)[1], O.overlay(gap)[1]]

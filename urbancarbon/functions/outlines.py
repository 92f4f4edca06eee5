"""Overlays of many small polygons at once, with their outlines, for whole Arrow batches.

The trapezoids of ``batches`` are joined into rings for all rows together, by the steps of ``overlay.outline``.  Rows whose
outline passes more than once through a point, and rows with very many edges, are left to ``overlay``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from . import batches as B
from . import overlay as O


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start``, ``start + 1``, ... of each run, one run after the other."""
    return np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class Rings:
    """Rings without their closing point: the row, part and place in the part of each, its number of points, and all points."""

    def __init__(self, row, part, place, size, x, y):
        self.row, self.part, self.place, self.size, self.x, self.y = row, part, place, size, x, y

    @classmethod
    def of(cls, row: int, geometry: list) -> Rings:
        """Those of one multipolygon with closed rings."""
        rings = [(k, place, ring[:-1]) for k, part in enumerate(geometry) for place, ring in enumerate(part)]
        points = np.array([p for *_, ring in rings for p in ring], dtype=float).reshape(-1, 2)
        return cls(np.full(len(rings), row), *(np.array([r[i] for r in rings], dtype=np.int64) for i in (0, 1)),
                   np.array([len(r[2]) for r in rings], dtype=np.int64), *points.T)


def multipolygons(found: list[Rings], rows: int, null: np.ndarray) -> pa.Array:
    """One geometry per row from its rings, which are closed; NULL where ``null``."""
    row, part, place, size, x, y = (np.concatenate([getattr(r, k) for r in found]) if found else np.zeros(0, dtype=np.int64)
                                    for k in ("row", "part", "place", "size", "x", "y"))
    order = np.lexsort((place, part, row))
    at = _gather((np.cumsum(size) - size)[order], size[order])
    row, part, size = row[order], part[order], size[order]
    ends = np.cumsum(size)
    at = np.insert(at, ends, at[ends - size])
    values = np.stack([x[at], y[at]], axis=1).astype(float).ravel()

    def lists(offsets, elements, **mask):
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements, **mask)

    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (part[1:] != part[:-1])])) if len(row) else np.zeros(0, dtype=np.int64)
    points = lists(np.arange(len(at) + 1) * 2, pa.array(values))
    parts = lists(np.append(first, len(row)), lists(np.append(0, np.cumsum(size + 1)), points))
    return lists(np.searchsorted(row[first], np.arange(rows + 1)), parts, mask=pa.array(null))


def overlays(subject: pa.Array, clips: pa.Array | None = None, window: pa.Array | None = None) -> tuple[np.ndarray, pa.Array]:
    """Area and multipolygon of each subject intersected with the union of its clips and with a box, where given; NULL for no subject."""
    sides = [B.Shapes(subject)]
    if clips is not None:
        sides.append(B.Shapes(clips, lists=True))
    if window is not None:
        sides.append(B.Boxes(*window.flatten().to_numpy().reshape(-1, 4).T))
    rows, areas, found = len(subject), np.zeros(len(subject)), []
    blocks, alone = B.row_blocks(tuple(sides))
    for side in sides:  # a point without coordinates is left out of its ring
        alone[side.row[np.isnan(side.edges).any(axis=0)]] = True
    for at, to, block in blocks:
        slabs = B.Slabs(*block)
        areas[at:to] = np.bincount(slabs.row, slabs.areas(), minlength=to - at)
        rings, odd = _outlines(slabs, to - at)
        for row in np.flatnonzero(odd & ~alone[at:to]).tolist():
            of = slice(*np.searchsorted(slabs.row, [row, row + 1]))
            traps = zip(*(v[of].tolist() for v in (slabs.left, slabs.right, *slabs.low, *slabs.high)), strict=True)
            found.append(Rings.of(at + row, O.outline(list(traps))))
        rings.row += at
        found.append(_without(rings, alone))
    null = subject.is_null().to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(alone & ~null).tolist():
        areas[row], geometry = O.overlay(subject[row].as_py(), *(None if v is None else v[row].as_py() for v in (clips, window)))
        found.append(Rings.of(row, geometry))
    return areas, multipolygons(found, rows, null)


def _without(rings: Rings, rows: np.ndarray) -> Rings:
    keep = ~rows[rings.row]
    if keep.all():
        return rings
    points = np.repeat(keep, rings.size)
    return Rings(*(v[keep] for v in (rings.row, rings.part, rings.place, rings.size)), rings.x[points], rings.y[points])


def _snapped(row, x, y, odd) -> np.ndarray:
    """The heights, those at one x that differ by rounding made equal; marks rows in ``odd`` where many such lie side by side."""
    order = np.lexsort((y, x, row))
    r, x, height = row[order], x[order], y[order]
    same = O.SAME_POINT * np.maximum(np.abs(x), np.abs(height))
    new = np.concatenate([[True], (r[1:] != r[:-1]) | (x[1:] != x[:-1]) | (height[1:] - height[:-1] > same[1:])])
    first = height[np.flatnonzero(new)[np.cumsum(new) - 1]]
    odd[r[height - first > same]] = True
    out = np.empty(len(y))
    out[order] = first
    return out


def _outlines(slabs: B.Slabs, rows: int) -> tuple[Rings, np.ndarray]:
    """The rings around each row's trapezoids, and which rows are left out."""
    odd = np.zeros(rows, dtype=bool)
    n = len(slabs.row)
    row, x0, x1 = slabs.row, slabs.left, slabs.right
    if not n:
        return Rings(*np.zeros((4, 0), dtype=np.int64), *np.zeros((2, 0))), odd
    lo0, lo1, hi0, hi1 = _snapped(np.tile(row, 4), np.concatenate([x0, x1, x0, x1]), np.concatenate([*slabs.low, *slabs.high]), odd).reshape(4, n)
    number = np.arange(n)
    # Lower edges run to the right and upper ones back, so that the set is on their left.
    kind = np.ones(n, dtype=np.int64)
    sides = _vertical_sides(row, x0, x1, lo0, lo1, hi0, hi1)
    s_row, s_kind, s_order, ax, ay, bx, by = (np.concatenate(v) for v in zip(
        sides, (row, kind, 2 * number, x0, lo0, x1, lo1), (row, kind, 2 * number + 1, x1, hi1, x0, hi0), strict=True))
    some = np.flatnonzero((ax != bx) | (ay != by))
    some = some[np.lexsort((s_order[some], s_kind[some], s_row[some]))]
    s_row, ax, ay, bx, by = (v[some] for v in (s_row, ax, ay, bx, by))
    # Each line goes on with the one that begins where it ends.
    m = len(some)
    r, x, y = np.tile(s_row, 2), np.concatenate([ax, bx]), np.concatenate([ay, by])
    order = np.lexsort((y, x, r))
    new = np.concatenate([[True], (np.diff(r[order]) != 0) | (np.diff(x[order]) != 0) | (np.diff(y[order]) != 0)])
    point = np.empty(2 * m, dtype=np.int64)
    point[order] = np.cumsum(new) - 1
    begin, end = point[:m], point[m:]
    odd[s_row[(np.bincount(begin, minlength=2 * m)[begin] != 1) | (np.bincount(begin, minlength=2 * m)[end] != 1) | (np.bincount(end, minlength=2 * m)[end] != 1)]] = True
    line_from = np.zeros(2 * m, dtype=np.int64)
    line_from[begin] = np.arange(m)
    after, used = line_from[end].tolist(), odd[s_row].tolist()
    lines, sizes = [], []
    for i in range(m):
        if not used[i]:
            before = len(lines)
            while not used[i]:
                used[i] = True
                lines.append(i)
                i = after[i]
            sizes.append(len(lines) - before)
    lines, size = np.array(lines, dtype=np.int64), np.array(sizes, dtype=np.int64)
    lines, size = lines[np.repeat(size >= 3, size)], size[size >= 3]
    ring_row, x, y = s_row[lines[np.cumsum(size) - size]], ax[lines], ay[lines]
    keep = _corners(size, x, y)
    at = np.cumsum(size) - size
    size = np.add.reduceat(keep, at, dtype=np.int64) if len(at) else size
    return _parts(ring_row, size, x[keep], y[keep]), odd


def _vertical_sides(row, x0, x1, lo0, lo1, hi0, hi1):
    """The parts of vertical sides that no two trapezoids share, as lines with the set on their left.

    They come in the order in which each x first ends or begins a trapezoid.
    """
    number = np.arange(len(row))
    events = []
    for x, lo, hi, ends in ((x1, lo1, hi1, 1), (x0, lo0, hi0, 0)):
        some = lo < hi
        when, ends_here = 2 * number[some] + 1 - ends, np.full(int(some.sum()), ends)
        events += [(row[some], x[some], lo[some], ends_here, 1 - ends_here, when), (row[some], x[some], hi[some], -ends_here, ends_here - 1, when)]
    r, x, y, left, right, when = (np.concatenate(v) for v in zip(*events, strict=True))
    order = np.lexsort((y, x, r))
    r, x, y, left, right, when = (v[order] for v in (r, x, y, left, right, when))
    left, right = np.cumsum(left), np.cumsum(right)  # trapezoids that end at x, and that begin there, above each height
    new = np.concatenate([[True], (r[1:] != r[:-1]) | (x[1:] != x[:-1])]) if len(r) else np.zeros(0, dtype=bool)
    when = np.minimum.reduceat(when, np.flatnonzero(new))[np.cumsum(new) - 1] if len(r) else when
    step = ~new[1:] & (y[1:] > y[:-1]) & ((left[:-1] > 0) != (right[:-1] > 0))
    at = np.flatnonzero(step)
    up = left[at] > 0
    # All of one x stay together, from below.
    place = np.empty(len(at), dtype=np.int64)
    place[np.lexsort((at, when[at], r[at]))] = np.arange(len(at))
    return r[at], np.zeros(len(at), dtype=np.int64), place, x[at], np.where(up, y[at], y[at + 1]), x[at], np.where(up, y[at + 1], y[at])


def _corners(size: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which points to keep, as ``overlay._drop_straight`` does: all rings take their first point, then their second, and so on."""
    keep = np.zeros(len(x), dtype=bool)
    if not len(size):
        return keep
    order = np.argsort(-size, kind="stable")
    first, n = (np.cumsum(size) - size)[order], size[order]
    px, py = x[first + n - 1], y[first + n - 1]
    kept = np.zeros(len(n), dtype=np.int64)
    for i in range(int(n[0])):
        k = int(np.searchsorted(-n, -i, "left"))  # rings with more than i points
        q = first[:k] + i
        r = np.where(i + 1 < n[:k], q + 1, first[:k])
        qx, qy, rx, ry, ox, oy = x[q], y[q], x[r], y[r], px[:k], py[:k]
        off = np.abs((qx - ox) * (ry - oy) - (qy - oy) * (rx - ox))
        corner = off > O.SAME_POINT * np.maximum(np.abs(qx), np.abs(qy)) * np.hypot(rx - ox, ry - oy)
        keep[q] = corner
        move = corner | (kept[:k] == 0)
        px[:k], py[:k] = np.where(move, qx, ox), np.where(move, qy, oy)
        kept[:k] += corner
    flat = np.zeros(len(size), dtype=bool)
    flat[order] = kept < 3
    return keep | np.repeat(flat, size)


def _parts(row: np.ndarray, size: np.ndarray, x: np.ndarray, y: np.ndarray) -> Rings:
    """Shells by their area, each with the holes inside it."""
    if not len(size):
        return Rings(row, row, row, size, x, y)
    at = np.cumsum(size) - size
    following = np.arange(1, len(x) + 1)
    following[at + size - 1] = at
    dx, dy = x - np.repeat(x[at], size), y - np.repeat(y[at], size)
    area = 0.5 * np.add.reduceat(dx * dy[following] - dx[following] * dy, at)
    order = np.lexsort((area, row))
    shells = order[area[order] > 0]
    first = np.searchsorted(row[shells], row[shells])
    part, place = np.full(len(row), -1), np.zeros(len(row), dtype=np.int64)
    part[shells] = np.arange(len(shells)) - first
    holes = np.flatnonzero(area < 0)
    held: dict[int, int] = {}
    for h, a, b in zip(holes.tolist(), *np.searchsorted(row[shells], [row[holes], row[holes] + 1]), strict=True):
        (ax, bx), (ay, by) = x[at[h] : at[h] + 2].tolist(), y[at[h] : at[h] + 2].tolist()
        probe = (0.5 * (ax + bx) + (by - ay) * 1e-7, 0.5 * (ay + by) - (bx - ax) * 1e-7)
        for s in shells[a:b].tolist():
            shell = slice(at[s], at[s] + size[s])
            if O._inside(probe, np.stack([x[shell], y[shell]], axis=1)):
                held[s] = held.get(s, 0) + 1
                part[h], place[h] = part[s], held[s]
                break
    keep = part >= 0
    points = np.repeat(keep, size)
    return Rings(row[keep], part[keep], place[keep], size[keep], x[points], y[points])

"""Bounds, contact and shared area of many small polygons at once, for whole Arrow batches.

A column of geometries is laid out as flat arrays of edges, each with its row and part, and every step runs over the
edges of all rows together.  Rings are read as closed and a part by the even-odd rule, as in ``overlay``, which takes over
for rows with very many edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from . import overlay as O

#: Pairs of edges that are looked at together, to bound memory.
BLOCK = 1 << 16
#: Rows with more edges near the result are left to ``overlay``, which sorts edges instead of comparing all.
MOST_EDGES = 256


def _down(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lengths of the lists (NULL: 0) and their elements in one array."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten()


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


class Shapes:
    """The edges (x1, y1, x2, y2) of a column of geometries, or of lists of geometries, in order of their rows."""

    def __init__(self, column: pa.Array, lists: bool = False):
        self.rows = len(column)
        row = np.arange(self.rows)
        if lists:
            counts, column = _down(column)
            row = np.repeat(row, counts)
        parts, column = _down(column)
        rings, column = _down(column)
        points, column = _down(column)
        size, values = _down(column)
        values = np.append(values.to_numpy(zero_copy_only=False), np.nan)
        at = _starts(size)
        x, y = values[np.where(size > 0, at, -1)], values[np.where(size > 1, at + 1, -1)]
        self.part_row = np.repeat(row, parts)
        ring_part = np.repeat(np.arange(len(rings)), rings)
        self.part = np.repeat(ring_part, points)
        self.row = self.part_row[self.part]
        follows = np.arange(1, len(x) + 1)
        full = points > 0
        follows[(_starts(points) + points - 1)[full]] = _starts(points)[full]
        self.edges = np.stack([x, y, x[follows], y[follows]]) if len(x) else np.zeros((4, 0))
        # The first point of each part's shell, where it has one.
        first = np.full(len(rings), -1)
        shell = _starts(rings)[rings > 0]
        first[rings > 0] = np.where(points[shell] > 0, _starts(points)[shell], -1)
        self.first = np.stack([np.append(x, np.nan)[first], np.append(y, np.nan)[first]])
        self.of_row = np.searchsorted(self.row, np.arange(self.rows + 1))

    def bounds(self) -> np.ndarray:
        """xmin, ymin, xmax and ymax of every row; NaN for a row without points."""
        out = np.full((4, self.rows), np.nan)
        some = self.of_row[1:] > self.of_row[:-1]
        at = self.of_row[:-1][some]
        if len(at):
            for i, (of, values) in enumerate(((np.fmin, self.edges[0]), (np.fmin, self.edges[1]), (np.fmax, self.edges[0]), (np.fmax, self.edges[1]))):
                out[i, some] = of.reduceat(values, at)
        return out


class Boxes(Shapes):
    """A box for every row, as shapes."""

    def __init__(self, xmin: np.ndarray, ymin: np.ndarray, xmax: np.ndarray, ymax: np.ndarray):
        self.rows = len(xmin)
        self.part_row = np.arange(self.rows)
        self.part = self.row = np.repeat(self.part_row, 4)
        x, y = np.stack([xmin, xmax, xmax, xmin], axis=1), np.stack([ymin, ymin, ymax, ymax], axis=1)
        self.edges = np.stack([x.ravel(), y.ravel(), np.roll(x, -1, axis=1).ravel(), np.roll(y, -1, axis=1).ravel()])
        self.of_row = np.arange(self.rows + 1) * 4


def has_parts(column: pa.Array) -> np.ndarray:
    return _down(column)[0] > 0


def ring_counts(column: pa.Array) -> np.ndarray:
    """The number of rings of each geometry."""
    parts, column = _down(column)
    return np.bincount(np.repeat(np.arange(len(parts)), parts), _down(column)[0], minlength=len(parts))


def _near(edges: np.ndarray, row: np.ndarray, box: np.ndarray) -> np.ndarray:
    """Whether each edge's own box meets the box of its row."""
    x1, y1, x2, y2 = edges
    xmin, ymin, xmax, ymax = box[:, row]
    return (np.maximum(x1, x2) >= xmin) & (np.minimum(x1, x2) <= xmax) & (np.maximum(y1, y2) >= ymin) & (np.minimum(y1, y2) <= ymax)


def _pairs(row_a: np.ndarray, row_b: np.ndarray, rows: int):
    """Every pair of positions in two sorted lists of rows that have the same row, in blocks of bounded size."""
    ends = np.searchsorted(row_b, np.arange(rows + 1))
    return O.spans(ends[row_a], ends[row_a + 1], BLOCK)


def _turn(ax, ay, bx, by, cx, cy):
    return np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _boxed(ax, ay, bx, by, cx, cy):
    return (np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by))


def boundaries_meet(a: Shapes, b: Shapes) -> np.ndarray:
    """Per row, whether some edge of ``a`` shares a point with some edge of ``b``."""
    met = np.zeros(a.rows, dtype=bool)
    some_a, some_b = np.flatnonzero(_near(a.edges, a.row, b.bounds())), np.flatnonzero(_near(b.edges, b.row, a.bounds()))
    for i, j in _pairs(a.row[some_a], b.row[some_b], a.rows):
        one, two = some_a[i], some_b[j]
        (ax, ay, bx, by), (cx, cy, dx, dy) = a.edges[:, one], b.edges[:, two]
        near = ((np.minimum(ax, bx) <= np.maximum(cx, dx)) & (np.minimum(cx, dx) <= np.maximum(ax, bx))
                & (np.minimum(ay, by) <= np.maximum(cy, dy)) & (np.minimum(cy, dy) <= np.maximum(ay, by)))
        one, (ax, ay, bx, by, cx, cy, dx, dy) = one[near], (v[near] for v in (ax, ay, bx, by, cx, cy, dx, dy))
        c, d = _turn(ax, ay, bx, by, cx, cy), _turn(ax, ay, bx, by, dx, dy)
        e, f = _turn(cx, cy, dx, dy, ax, ay), _turn(cx, cy, dx, dy, bx, by)
        flat = (c == 0) & (d == 0)
        # A point, which is what the closing edge of a closed ring is, lies on every line: it must also lie on the other edge.
        line = flat & ((e == 0) | (ax != bx) | (ay != by))
        line &= _boxed(ax, ay, bx, by, cx, cy) | _boxed(ax, ay, bx, by, dx, dy) | _boxed(cx, cy, dx, dy, ax, ay) | _boxed(cx, cy, dx, dy, bx, by)
        met[a.row[one[((c * d <= 0) & (e * f <= 0) & ~flat) | line]]] = True
    return met


def begins_inside(a: Shapes, b: Shapes) -> np.ndarray:
    """Per row, whether the first point of some part of ``a`` lies inside ``b``."""
    inside = np.zeros(a.rows, dtype=bool)
    for i, edge in _pairs(a.part_row, b.row, a.rows):
        if not len(i):
            continue
        (px, py), (x1, y1, x2, y2) = a.first[:, i], b.edges[:, edge]
        with np.errstate(divide="ignore", invalid="ignore"):
            crosses = ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
        start = np.flatnonzero(np.concatenate([[True], (i[1:] != i[:-1]) | (b.part[edge][1:] != b.part[edge][:-1])]))
        odd = np.add.reduceat(crosses.astype(np.int64), start) % 2 == 1
        inside[a.part_row[i[start[odd]]]] = True
    return inside


def ring_areas(column: pa.Array) -> np.ndarray:
    """Per geometry, the areas of its shells without their holes."""
    s = Shapes(column)
    _, parts = _down(column)
    rings, below = _down(parts)
    points, _ = _down(below)
    some = points > 0
    at = _starts(points)[some]
    areas = np.zeros(len(points))
    if len(at):
        x0, y0 = np.repeat(s.edges[0][at], points[some]), np.repeat(s.edges[1][at], points[some])
        x1, y1, x2, y2 = s.edges
        areas[some] = np.abs(np.add.reduceat((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0), at)) / 2
    sign = np.full(len(points), -1.0)
    sign[_starts(rings)[rings > 0]] = 1.0
    return np.bincount(s.part_row[np.repeat(np.arange(len(rings)), rings)], areas * sign, minlength=s.rows).astype(float)


def shared_areas(*sides: Shapes) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the area that lies in every one of ``sides``, and whether it has too many edges to be worked out here."""
    area = np.zeros(sides[0].rows)
    blocks, large = row_blocks(sides)
    for at, to, block in blocks:
        slabs = Slabs(*block)
        area[at:to] = np.bincount(slabs.row, slabs.areas(), minlength=to - at)
    return area, large


def row_blocks(sides: tuple[Shapes, ...]):
    """The edges near each row's result, for so many rows at a time that all pairs of their edges fit, and which rows have too many.

    A block is the first and last row, and what ``Slabs`` takes.
    """
    rows = sides[0].rows
    bounds = [s.bounds() for s in sides]
    box = np.concatenate([np.max([b[:2] for b in bounds], axis=0), np.min([b[2:] for b in bounds], axis=0)])
    open_ = (box[0] < box[2]) & (box[1] <= box[3])
    edges, row = np.concatenate([s.edges for s in sides], axis=1), np.concatenate([s.row for s in sides])
    side = np.repeat(np.arange(len(sides)), [len(s.row) for s in sides])
    part = np.concatenate([s.part + sum(len(t.part_row) for t in sides[:i]) for i, s in enumerate(sides)])
    keep = open_[row] & (np.maximum(edges[0], edges[2]) >= box[0][row]) & (np.minimum(edges[0], edges[2]) <= box[2][row])
    large = np.bincount(row[keep], minlength=rows) > MOST_EDGES
    keep &= ~large[row]
    order = np.flatnonzero(keep)
    order = order[np.argsort(row[order], kind="stable")]
    edges, row, side, part = edges[:, order], row[order], side[order], part[order]
    ends = np.searchsorted(row, np.arange(rows + 1))
    work = np.cumsum(np.diff(ends) ** 2)

    def blocks():
        at = 0
        while at < rows:
            to = max(at + 1, int(np.searchsorted(work, (work[at - 1] if at else 0) + 2 * BLOCK, "right")))
            some = slice(ends[at], ends[to])
            if ends[to] > ends[at]:
                yield at, to, (edges[:, some], row[some] - at, side[some], part[some], box[:, at:to], len(sides))
            at = to

    return blocks(), large


def _every_pair(row_a, row_b, rows):
    ends = np.searchsorted(row_b, np.arange(rows + 1))
    counts = ends[row_a + 1] - ends[row_a]
    i = np.repeat(np.arange(len(row_a)), counts)
    return i, np.arange(len(i)) - np.repeat(_starts(counts), counts) + ends[row_a][i]


class Slabs:
    """What lies in every side, as trapezoids: their row, left and right end, and the heights of their lower and upper edge at both.

    As in ``overlay``, each row is cut into slabs at every vertex and crossing near the result.  In a slab, edges are walked
    upwards, counting the parts of each side that one is in.
    """

    def __init__(self, edges, row, side, part, box, n_sides):
        self.row, self.left, self.right, self.low, self.high = _trapezoids(edges, row, side, part, box, n_sides)

    def areas(self) -> np.ndarray:
        return (self.right - self.left) * 0.5 * ((self.high[0] - self.low[0]) + (self.high[1] - self.low[1]))


def _trapezoids(edges, row, side, part, box, n_sides):
    rows = box.shape[1]
    near = np.flatnonzero(_near(edges, row, box))
    i, j = _every_pair(row[near], row[near], rows)
    i, j = near[i[i < j]], near[j[i < j]]
    (x1, y1, x2, y2), (x3, y3, x4, y4) = edges[:, i], edges[:, j]
    d = (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3)
    with np.errstate(divide="ignore", invalid="ignore"):
        t, u = ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / d, ((x3 - x1) * (y2 - y1) - (y3 - y1) * (x2 - x1)) / d
        cross = (d != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
        crossing = (x1 + t * (x2 - x1))[cross]
    every = np.arange(rows)
    x_row = np.concatenate([row[near], row[near], row[i[cross]], every, every])
    x = np.concatenate([edges[0][near], edges[2][near], crossing, box[0], box[2]])
    inside = (x >= box[0][x_row]) & (x <= box[2][x_row])
    x, x_row = x[inside], x_row[inside]
    order = np.lexsort((x, x_row))
    x, x_row = x[order], x_row[order]
    slab = np.flatnonzero((x_row[1:] == x_row[:-1]) & (x[1:] > x[:-1]))
    left, right, slab_row = x[slab], x[slab + 1], x_row[slab]
    middle = left + (right - left) * O.SAMPLE_AT
    i, j = _every_pair(row, slab_row, rows)
    through = (np.minimum(edges[0][i], edges[2][i]) <= middle[j]) & (np.maximum(edges[0][i], edges[2][i]) > middle[j])
    i, j = i[through], j[through]
    if not len(i):
        return np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0), np.zeros((2, 0)), np.zeros((2, 0))
    x1, y1, x2, y2 = edges[:, i]
    y = y1 + (middle[j] - x1) * (y2 - y1) / (x2 - x1)
    # Of a part's edges in a slab, every other one leads into it, from below.
    order = np.lexsort((i, y, part[i], j))
    new = np.concatenate([[True], (j[order][1:] != j[order][:-1]) | (part[i[order]][1:] != part[i[order]][:-1])])
    place = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    alone = (place % 2 == 0) & np.append(new[1:], True)  # next to a point without coordinates
    step = np.empty(len(order), dtype=np.int64)
    step[order] = np.where(alone, 0, 1 - 2 * (place % 2))
    order = np.lexsort((i, y, j))
    i, j, y, step = i[order], j[order], y[order], step[order]
    same = j[:-1] == j[1:]
    within = same.copy()
    for s in range(n_sides):  # the steps of a slab add up to 0, so sums can run on through all slabs
        within &= np.cumsum(np.where(side[i] == s, step, 0))[:-1] > 0
    # Between edges at one height there is nothing, neither of the set nor of what is around it.
    gaps = np.flatnonzero(~same | (y[1:] > y[:-1]))
    within = np.concatenate([[False], within[gaps], [False]])
    begins, ends = np.flatnonzero(within[1:-1] & ~within[:-2]), np.flatnonzero(within[1:-1] & ~within[2:])
    # Of the edges at that height, the first one that leads into a part, or out of one.
    into, out = np.flatnonzero(step > 0), np.flatnonzero(step < 0)
    low = into[np.searchsorted(into, np.where(begins > 0, gaps[begins - 1] + 1, 0))]
    high = out[np.searchsorted(out, gaps[ends] + 1)]
    slab = j[low]

    def heights(edge):
        x1, y1, x2, y2 = edges[:, i[edge]]
        return np.stack([np.where(x == x1, y1, np.where(x == x2, y2, y1 + (x - x1) * (y2 - y1) / (x2 - x1))) for x in (left[slab], right[slab])])

    return slab_row[slab], left[slab], right[slab], heights(low), heights(high)

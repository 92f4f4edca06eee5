"""Rules for rings, and their canonical form, for whole Arrow batches of geometries.

The points of all rings lie in flat arrays, each with its ring, and every step runs over all of them.  A ring is read as
closed; points without coordinates are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from . import overlay as O
from .batches import _down, _starts, _turn


class Rings:
    """The points (x, y) of rings, one ring after the other, with the number of points of each."""

    def __init__(self, x: np.ndarray, y: np.ndarray, size: np.ndarray):
        self.x, self.y, self.size = x, y, size
        self.start = _starts(size)
        self.ring = np.repeat(np.arange(len(size)), size)

    def next_to(self, step: int) -> np.ndarray:
        """The place of each point's neighbour, round the ring."""
        start = self.start[self.ring]
        return start + (np.arange(len(self.x)) - start + step) % self.size[self.ring]

    def where(self, keep: np.ndarray) -> Rings:
        return Rings(self.x[keep], self.y[keep], np.bincount(self.ring[keep], minlength=len(self.size)))

    def any(self, of_points: np.ndarray) -> np.ndarray:
        return np.bincount(self.ring[of_points], minlength=len(self.size)) > 0

    def repeats(self) -> np.ndarray:
        """Which points are equal to the one before them in their ring."""
        before = np.arange(len(self.x)) - 1
        return (before >= self.start[self.ring]) & (self.x == self.x[before]) & (self.y == self.y[before])

    def closed(self) -> np.ndarray:
        """Which rings end at the point where they begin."""
        closed = np.zeros(len(self.size), dtype=bool)
        some = self.size > 0
        first, last = self.start[some], (self.start + self.size - 1)[some]
        closed[some] = (self.x[first] == self.x[last]) & (self.y[first] == self.y[last])
        return closed

    def clean(self) -> Rings:
        """Without repeats and closing points."""
        once = self.where(~self.repeats())
        keep = np.ones(len(once.x), dtype=bool)
        closed = once.closed() & (once.size > 1)
        keep[(once.start + once.size - 1)[closed]] = False
        return once.where(keep)


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Rings]:
    """The number of parts of each geometry, that of rings of each part, and all rings."""
    parts, column = _down(column)
    rings, column = _down(column)
    points, column = _down(column)
    size, values = _down(column)
    values, at, some = values.to_numpy(zero_copy_only=False), _starts(size), size >= 2
    ring = np.repeat(np.arange(len(points)), points)[some]
    # Adding zero makes -0.0 the same as 0.0.
    return parts, rings, Rings(values[at[some]] + 0.0, values[at[some] + 1] + 0.0, np.bincount(ring, minlength=len(points)))


def broken_rules(column: pa.Array) -> dict[str, np.ndarray]:
    """Per geometry and rule, whether one of its rings breaks it."""
    parts, rings, raw = _read(column)
    row = np.repeat(np.repeat(np.arange(len(parts)), parts), rings)
    clean = raw.clean()
    order = np.lexsort((clean.y, clean.x, clean.ring))
    r, x, y = clean.ring[order], clean.x[order], clean.y[order]
    new = np.ones(len(r), dtype=bool)
    new[1:] = (r[1:] != r[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    rules = {
        "unclosed": (raw.size > 0) & ~raw.closed(),
        "repeated_points": raw.any(raw.repeats()),
        "short_ring": np.bincount(r[new], minlength=len(clean.size)) < 3,
        "self_crossing": _self_crossing(clean),
    }
    return {rule: np.bincount(row[broken], minlength=len(parts)) > 0 for rule, broken in rules.items()}


def _between(ax, ay, bx, by, cx, cy):
    return (np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by))


def _self_crossing(r: Rings) -> np.ndarray:
    """Which rings have two edges that share a point other than the common end of neighbours."""
    crossing = np.zeros(len(r.size), dtype=bool)
    after, end = r.next_to(1), (r.start + r.size)[r.ring]
    first = np.where(r.size[r.ring] >= 3, np.arange(len(r.x)) + 1, end)
    for i, j in O.spans(first, end, 1 << 16):
        ax, ay, bx, by, cx, cy, dx, dy = (v[k] for k in (i, after[i], j, after[j]) for v in (r.x, r.y))
        c, d, e, f = _turn(ax, ay, bx, by, cx, cy), _turn(ax, ay, bx, by, dx, dy), _turn(cx, cy, dx, dy, ax, ay), _turn(cx, cy, dx, dy, bx, by)
        line = (c == 0) & (d == 0)
        meet = (c * d <= 0) & (e * f <= 0) & ~line
        meet |= line & (_between(ax, ay, bx, by, cx, cy) | _between(ax, ay, bx, by, dx, dy) | _between(cx, cy, dx, dy, ax, ay) | _between(cx, cy, dx, dy, bx, by))
        # Neighbours meet at their common end; they cross only if they fold back over each other along one line.
        fold = (d == 0) & ((ax - bx) * (dx - bx) + (ay - by) * (dy - by) > 0)
        fold_last = (f == 0) & ((cx - ax) * (bx - ax) + (cy - ay) * (by - ay) > 0)
        found = np.where(j == i + 1, fold, np.where(after[j] == i, fold_last, meet))
        crossing[r.ring[i[found]]] = True
    return crossing


def canonical_rings(column: pa.Array) -> pa.Array:
    """The geometries with every ring open, without repeats or points on a straight run, and as the least of all
    sequences that start at its least point and go either way round."""
    parts, rings, r = _read(column)
    r = r.clean()
    if len(r.x):
        before, after = r.next_to(-1), r.next_to(1)
        x0, y0, x2, y2 = r.x[before], r.y[before], r.x[after], r.y[after]
        straight = (_turn(x0, y0, r.x, r.y, x2, y2) == 0) & ((x0 - r.x) * (x2 - r.x) + (y0 - r.y) * (y2 - r.y) < 0)
        r = r.where(~straight | (r.size[r.ring] < 3))
    x, y = r.x, r.y
    if len(x):
        some = np.flatnonzero(r.size)
        least = np.zeros(len(r.size), dtype=np.int64)
        order = np.lexsort((y, x, r.ring))
        least[some] = order[r.start[some]]
        before, after = r.next_to(-1)[least], r.next_to(1)[least]
        back = (x[before] < x[after]) | (x[before] == x[after]) & (y[before] < y[after])
        at = np.arange(len(x)) - r.start[r.ring]
        place = r.start[r.ring] + (least[r.ring] - r.start[r.ring] + np.where(back[r.ring], -at, at)) % r.size[r.ring]
        x, y = x[place], y[place]
        # A ring that passes more than once through its least point, or goes out and back there, needs all its sequences.
        second = order[np.minimum(r.start + 1, len(x) - 1)]
        unclear = (r.size > 1) & ((r.x[second] == r.x[least]) & (r.y[second] == r.y[least]) | (r.x[before] == r.x[after]) & (r.y[before] == r.y[after]))
        for k in np.flatnonzero(unclear).tolist():
            own = slice(r.start[k], r.start[k] + r.size[k])
            x[own], y[own] = np.array(_least_sequence(list(zip(r.x[own].tolist(), r.y[own].tolist(), strict=True)))).T
    lists = pa.ListArray.from_arrays
    points = lists(pa.array(np.arange(len(x) + 1) * 2, pa.int32()), pa.array(np.stack([x, y], axis=1).ravel()))
    for size in (r.size, rings, parts):
        points = lists(pa.array(np.append(0, np.cumsum(size)), pa.int32()), points)
    return points


def _least_sequence(ring: list[tuple]) -> list[tuple]:
    first = min(ring)
    turned = [ring[k:] + ring[:k] for k, p in enumerate(ring) if p == first]
    return min(way for t in turned for way in (t, t[:1] + t[:0:-1]))

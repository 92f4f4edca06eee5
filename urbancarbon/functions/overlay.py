"""Exact polygon overlay by vertical slabs, for use inside Spark tasks.

A region is a list of parts and a part a list of rings of (x, y) points.  A part
covers the points that lie inside an odd number of its rings (so a hole is a
ring inside the shell, and a self-crossing ring is read by the even-odd rule);
the parts of a region are united.  Rings are read as closed and repeated points
are ignored.

The overlay cuts the plane at every vertex and every crossing of two edges near
the result into vertical slabs.  Inside a slab no two of those edges cross, so
each region's cross-section is a fixed list of intervals whose ends move
linearly with x; the wanted set (``subject`` intersected with the union of
``clips``) is then a list of trapezoids per slab.  Its area is exact and its
outline is recovered by chaining the trapezoid sides that are not shared.  This is the one geometry routine that clipping, coverage, repair and
dicing of large polygons rely on; everything around it runs as Spark joins and
aggregates.
"""

from __future__ import annotations

import math

import numpy as np

# Where inside a slab its cross-section is taken, as a fraction of its width (an
# irrational number, so that it does not fall on a data coordinate).
SAMPLE_AT = math.sqrt(2.0) - 1.0


def clean_rings(geometry) -> list[list[np.ndarray]]:
    """Parts as lists of (n, 2) arrays: closing point and consecutive repeats dropped."""
    parts = []
    for part in geometry if geometry is not None else []:
        rings = []
        for ring in part if part is not None else []:
            if ring is None or len(ring) == 0:
                continue
            a = np.asarray([p for p in ring if p is not None and len(p) >= 2], dtype=float).reshape(-1, 2)[:, :2]
            if len(a) > 1:
                keep = np.ones(len(a), dtype=bool)
                keep[1:] = np.any(a[1:] != a[:-1], axis=1)
                a = a[keep]
            if len(a) > 1 and np.all(a[0] == a[-1]):
                a = a[:-1]
            if len(a) >= 3:
                rings.append(a)
        if rings:
            parts.append(rings)
    return parts


def _edges(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Per part, its edges as rows (x1, y1, x2, y2)."""
    out = []
    for rings in parts:
        e = [np.hstack([r, np.roll(r, -1, axis=0)]) for r in rings]
        out.append(np.vstack(e) if e else np.zeros((0, 4)))
    return out


def _bbox(edges: list[np.ndarray]):
    allp = np.vstack([e for e in edges if len(e)]) if any(len(e) for e in edges) else None
    if allp is None:
        return None
    xs = np.concatenate([allp[:, 0], allp[:, 2]])
    ys = np.concatenate([allp[:, 1], allp[:, 3]])
    return xs.min(), ys.min(), xs.max(), ys.max()


# Pairs of edges, or of an edge and a slab, that are looked at together, to bound memory for polygons with many vertices.
BLOCK = 1 << 20


def spans(first: np.ndarray, last: np.ndarray, block: int = BLOCK):
    """The numbers from ``first`` to before ``last`` of each row, with the row they belong to, in blocks of bounded size."""
    counts = np.maximum(last - first, 0)
    ends = np.cumsum(counts)
    at = 0
    while at < len(counts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + block, "right")))
        some = counts[at:to]
        row = np.repeat(np.arange(at, to), some)
        yield row, np.arange(len(row)) - np.repeat(np.cumsum(some) - some, some) + first[row]
        at = to


def _crossing_xs(e: np.ndarray) -> np.ndarray:
    """x of every proper crossing between two edges of ``e``; only edges that overlap in x and y are compared."""
    if len(e) < 2:
        return np.zeros(0)
    order = np.argsort(np.minimum(e[:, 0], e[:, 2]), kind="stable")
    edges, e = e, e[order]
    left, right = np.minimum(e[:, 0], e[:, 2]), np.maximum(e[:, 0], e[:, 2])
    low, high = np.minimum(e[:, 1], e[:, 3]), np.maximum(e[:, 1], e[:, 3])
    found = [np.zeros(0)]
    for i, j in spans(np.arange(1, len(e) + 1), np.searchsorted(left, right, "right")):
        near = (low[i] <= high[j]) & (low[j] <= high[i])
        one, two = order[i[near]], order[j[near]]
        (x1, y1, x2, y2), (x3, y3, x4, y4) = edges[np.minimum(one, two)].T, edges[np.maximum(one, two)].T
        d = (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / d
            u = ((x3 - x1) * (y2 - y1) - (y3 - y1) * (x2 - x1)) / d
            ok = (d != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
            found.append((x1 + t * (x2 - x1))[ok])
    return np.concatenate(found)


def _intervals_by_slab(e: np.ndarray, xms: np.ndarray) -> list[list[tuple]]:
    """Per sample point of ``xms``, the even-odd intervals of one part: (lo, hi, lo edge, hi edge).

    Only the slabs that an edge passes are looked at, so the work follows the number of places where edges and slabs meet.
    """
    out: list[list[tuple]] = [[] for _ in range(len(xms))]
    if len(e) < 2 or len(xms) == 0:
        return out
    left, right = np.minimum(e[:, 0], e[:, 2]), np.maximum(e[:, 0], e[:, 2])
    slabs, edges, heights = [], [], []
    for edge, slab in spans(np.searchsorted(xms, left, "right"), np.searchsorted(xms, right, "left")):
        x1, y1, x2, y2 = e[edge].T
        slabs.append(slab)
        edges.append(edge)
        heights.append(y1 + (xms[slab] - x1) * (y2 - y1) / (x2 - x1))
    slab, edge, y = np.concatenate(slabs), np.concatenate(edges), np.concatenate(heights)
    if not len(slab):
        return out
    order = np.lexsort((edge, y, slab))
    slab, edge, y = slab[order], edge[order], y[order].tolist()
    rows = e[edge]
    first = np.flatnonzero(np.concatenate([[True], slab[1:] != slab[:-1]]))
    for j, a, b in zip(slab[first].tolist(), first.tolist(), [*first[1:].tolist(), len(slab)], strict=True):
        out[j] = [(y[i], y[i + 1], rows[i], rows[i + 1]) for i in range(a, b - 1, 2)]
    return out


def _union(intervals: list[tuple]) -> list[tuple]:
    out: list[list] = []
    for lo, hi, le, he in sorted(intervals, key=lambda t: t[0]):
        if out and lo <= out[-1][1]:
            if hi > out[-1][1]:
                out[-1][1], out[-1][3] = hi, he
        else:
            out.append([lo, hi, le, he])
    return [tuple(t) for t in out]


def _intersect(a: list[tuple], b: list[tuple]) -> list[tuple]:
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        lo, le = (a[i][0], a[i][2]) if a[i][0] >= b[j][0] else (b[j][0], b[j][2])
        hi, he = (a[i][1], a[i][3]) if a[i][1] <= b[j][1] else (b[j][1], b[j][3])
        if hi > lo:
            out.append((lo, hi, le, he))
        if a[i][1] < b[j][1]:
            i += 1
        else:
            j += 1
    return out


def _y(edge: np.ndarray, x: float) -> float:
    """y of one non-vertical edge at ``x``, exact at its end points (scalar arithmetic)."""
    x1, y1, x2, y2 = edge.tolist()
    if x == x1:
        return y1
    if x == x2:
        return y2
    return y1 + (x - x1) * (y2 - y1) / (x2 - x1)


def trapezoids(subject, clips=None, window=None):
    """Slabs of ``subject`` (intersected with the union of ``clips`` when given).

    ``window`` (xmin, ymin, xmax, ymax) further restricts the result to a box.
    Returns ``(area, traps)`` with traps as (x0, x1, lo0, lo1, hi0, hi1).
    """
    s_all = _edges(clean_rings(subject))
    c_all = None if clips is None else [e for c in clips for e in _edges(clean_rings(c))]
    s_edges = [e[e[:, 0] != e[:, 2]] for e in s_all]
    c_edges = None if c_all is None else [e[e[:, 0] != e[:, 2]] for e in c_all]
    sb = _bbox(s_edges)
    if sb is None:
        return 0.0, []
    xlo, ylo, xhi, yhi = sb
    if c_edges is not None:
        cb = _bbox(c_edges)
        if cb is None:
            return 0.0, []
        xlo, ylo, xhi, yhi = max(xlo, cb[0]), max(ylo, cb[1]), min(xhi, cb[2]), min(yhi, cb[3])
        if xlo >= xhi or ylo > yhi:
            return 0.0, []
    box = None
    if window is not None:
        wx0, wy0, wx1, wy1 = (float(v) for v in window)
        xlo, ylo, xhi, yhi = max(xlo, wx0), max(ylo, wy0), min(xhi, wx1), min(yhi, wy1)
        if xlo >= xhi or ylo >= yhi:
            return 0.0, []
        box = [(wy0, wy1, np.array([wx0, wy0, wx1, wy0]), np.array([wx0, wy1, wx1, wy1]))]
    every = np.vstack([e for e in s_all + (c_all or []) if len(e)])
    near = every[(np.maximum(every[:, 0], every[:, 2]) >= xlo) & (np.minimum(every[:, 0], every[:, 2]) <= xhi)
                 & (np.maximum(every[:, 1], every[:, 3]) >= ylo) & (np.minimum(every[:, 1], every[:, 3]) <= yhi)]
    if box is not None:
        near = np.vstack([near, box[0][2], box[0][3]])
    # Only edges reaching the result box can start or end a slab that matters: a vertex
    # between two edges outside it changes the count of crossings beyond the box by 0
    # or 2, which leaves the even-odd reading inside unchanged.
    xs = np.concatenate([near[:, 0], near[:, 2], _crossing_xs(near), [xlo, xhi]])
    xs = np.unique(xs[(xs >= xlo) & (xs <= xhi)])
    area, traps = 0.0, []
    # Which edges bound the set does not change inside a slab, so any inner point shows them;
    # the area then comes from their ends (a trapezoid).  Not the midpoint: vertices of edges
    # away from the box are no slab ends, and a midpoint of decimal coordinates often lands
    # exactly on one.
    xms = xs[:-1] + (xs[1:] - xs[:-1]) * SAMPLE_AT
    s_iv = [_intervals_by_slab(e, xms) for e in s_edges]
    c_iv = None if c_edges is None else [_intervals_by_slab(e, xms) for e in c_edges]
    for j, (x0, x1) in enumerate(zip(xs[:-1].tolist(), xs[1:].tolist())):
        cur = _union([iv for part in s_iv for iv in part[j]])
        if c_iv is not None:
            cur = _intersect(cur, _union([iv for part in c_iv for iv in part[j]]))
        if box is not None:
            cur = _intersect(cur, box)
        for lo, hi, le, he in cur:
            lo0, lo1, hi0, hi1 = _y(le, x0), _y(le, x1), _y(he, x0), _y(he, x1)
            area += (x1 - x0) * 0.5 * ((hi0 - lo0) + (hi1 - lo1))
            traps.append((float(x0), float(x1), lo0, lo1, hi0, hi1))
    return area, traps


def overlay_area(subject, clips=None, window=None) -> float:
    """Area of ``subject``, or of its intersection with the union of ``clips``."""
    return trapezoids(subject, clips, window)[0]


# Corners at one x whose heights differ by less than this share of the coordinates are one point.
SAME_POINT = 1e-13


def _snap_corners(traps) -> list[tuple]:
    """Trapezoids whose corners agree exactly where they meet.

    Where two edges cross, each gives the height of the crossing with its own
    rounding.  Left apart, the outline would end there and close across the shape.
    """
    heights: dict[float, set] = {}
    for x0, x1, lo0, lo1, hi0, hi1 in traps:
        heights.setdefault(x0, set()).update((lo0, hi0))
        heights.setdefault(x1, set()).update((lo1, hi1))
    snapped: dict[tuple, float] = {}
    for x, ys in heights.items():
        kept = None
        for y in sorted(ys):
            if kept is None or y - kept > SAME_POINT * max(abs(x), abs(y)):
                kept = y
            snapped[x, y] = kept
    return [(x0, x1, snapped[x0, lo0], snapped[x1, lo1], snapped[x0, hi0], snapped[x1, hi1])
            for x0, x1, lo0, lo1, hi0, hi1 in traps]


def _vertical_sides(traps) -> list[tuple]:
    """Unshared parts of the trapezoids' vertical sides, directed with the set on their left."""
    by_x: dict[float, dict] = {}
    for x0, x1, lo0, lo1, hi0, hi1 in traps:
        for x, lo, hi, left in ((x1, lo1, hi1, True), (x0, lo0, hi0, False)):
            if lo < hi:
                steps = by_x.setdefault(x, {})
                for y, step in ((lo, 1), (hi, -1)):
                    steps.setdefault(y, [0, 0])[left] += step
    segs = []
    for x, steps in by_x.items():
        ys = sorted(steps)
        left = right = 0  # trapezoids that end at x, and that begin there, around the current height
        for ya, yb in zip(ys[:-1], ys[1:]):
            right, left = right + steps[ya][0], left + steps[ya][1]
            if left and not right:
                segs.append(((x, ya), (x, yb)))
            elif right and not left:
                segs.append(((x, yb), (x, ya)))
    return segs


def _signed_area(ring) -> float:
    a = np.asarray(ring)
    x, y = a[:, 0] - a[0, 0], a[:, 1] - a[0, 1]
    return 0.5 * float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def _inside(pt, ring) -> bool:
    a = np.asarray(ring)
    x1, y1 = a[:, 0], a[:, 1]
    x2, y2 = np.roll(x1, -1), np.roll(y1, -1)
    cross = (y1 > pt[1]) != (y2 > pt[1])
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = x1 + (pt[1] - y1) * (x2 - x1) / (y2 - y1)
    return bool(np.count_nonzero(cross & (pt[0] < xi)) % 2)


def _chain(segs: list[tuple]) -> list[list]:
    """Link directed segments into closed rings, turning left at shared vertices so that regions
    touching at a point come out as separate rings."""
    starts: dict[tuple, list[int]] = {}
    for i, (a, _) in enumerate(segs):
        starts.setdefault(a, []).append(i)
    used = [False] * len(segs)
    rings = []
    for i in range(len(segs)):
        if used[i]:
            continue
        ring, cur = [segs[i][0]], i
        while True:
            used[cur] = True
            a, b = segs[cur]
            if b == ring[0]:
                break
            ring.append(b)
            options = [j for j in starts.get(b, []) if not used[j]]
            if not options:
                break
            dx, dy = b[0] - a[0], b[1] - a[1]

            def turn(j):
                ex, ey = segs[j][1][0] - b[0], segs[j][1][1] - b[1]
                return math.atan2(dx * ey - dy * ex, dx * ex + dy * ey)

            cur = max(options, key=turn)
        if len(ring) >= 3:
            rings.append(ring)
    return rings


def _split_pinches(ring: list) -> list[list]:
    """Split a ring that passes twice through a point into loops that each pass once.

    Where the set touches itself at a point, the outline walk can join two loops
    there; apart they are a shell and a hole (or two shells) touching at that point.
    """
    loops, stack, seen = [], [], {}
    for p in ring:
        if p in seen:
            i = seen[p]
            loops.append(stack[i:])
            for q in stack[i + 1:]:
                seen.pop(q, None)
            stack = stack[:i + 1]
        else:
            seen[p] = len(stack)
            stack.append(p)
    loops.append(stack)
    return [r for r in loops if len(r) >= 3]


def _drop_straight(ring: list) -> list:
    """Leave out points that lie, but for rounding, on the line between their neighbours: ends of slabs, mostly."""
    out = []
    n = len(ring)
    for i in range(n):
        p, q, r = out[-1] if out else ring[i - 1], ring[i], ring[(i + 1) % n]
        off = abs((q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0]))
        if off > SAME_POINT * max(abs(q[0]), abs(q[1])) * math.dist(p, r):
            out.append(q)
    return out if len(out) >= 3 else ring


def outline(traps) -> list:
    """The trapezoids' union as a multipolygon: closed shells (counter-clockwise) with their holes."""
    traps = _snap_corners(traps)
    segs = _vertical_sides(traps)
    for x0, x1, lo0, lo1, hi0, hi1 in traps:
        segs.append(((x0, lo0), (x1, lo1)))
        segs.append(((x1, hi1), (x0, hi0)))
    segs = [s for s in segs if s[0] != s[1]]
    rings = [_drop_straight(loop) for r in _chain(segs) for loop in _split_pinches(r)]
    shells, holes = [], []
    for r in rings:
        a = _signed_area(r)
        if a > 0:
            shells.append((a, r))
        elif a < 0:
            holes.append(r)
    shells.sort(key=lambda t: t[0])
    parts = [[r] for _, r in shells]
    for h in holes:
        (ax, ay), (bx, by) = h[0], h[1]
        probe = (0.5 * (ax + bx) + (by - ay) * 1e-7, 0.5 * (ay + by) - (bx - ax) * 1e-7)
        for k, (_, s) in enumerate(shells):
            if _inside(probe, s):
                parts[k].append(h)
                break
    return [[[list(p) for p in ring] + [list(ring[0])] for ring in part] for part in parts]


def overlay(subject, clips=None, window=None):
    """(area, multipolygon) of ``subject``, or of its intersection with the union of ``clips``."""
    area, traps = trapezoids(subject, clips, window)
    return area, outline(traps)

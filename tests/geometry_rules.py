"""Plain-Python restatements of the polygon rules, used to check the Spark expressions."""

from __future__ import annotations

import math


def ring_area(ring):
    n = len(ring)
    if n < 3:
        return 0.0
    x0, y0 = ring[0]
    s = 0.0
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        s += (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)
    return abs(s) / 2.0


def area(geom):
    if not geom:
        return None
    total = 0.0
    for part in geom:
        if not part:
            continue
        areas = [ring_area(r) for r in part]
        total += areas[0] - sum(areas[1:])
    return total


def clean(ring):
    out = []
    for p in ring:
        if not out or list(p) != list(out[-1]):
            out.append(list(p))
    if len(out) > 1 and out[0] == out[-1]:
        out.pop()
    return out


def orient(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def on_box(a, b, c):
    return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])


def seg_meet(a, b, c, d):
    o1, o2, o3, o4 = (math.copysign(1, v) if v else 0 for v in (orient(a, b, c), orient(a, b, d),
                                                                orient(c, d, a), orient(c, d, b)))
    if o1 == 0 and o2 == 0:
        return on_box(a, b, c) or on_box(a, b, d) or on_box(c, d, a) or on_box(c, d, b)
    return o1 * o2 <= 0 and o3 * o4 <= 0


def self_crosses(ring):
    r = clean(ring)
    m = len(r)
    if m < 3:
        return False
    edges = [(r[i], r[(i + 1) % m]) for i in range(m)]
    for i in range(m):
        for j in range(i + 1, m):
            a, b = edges[i]
            c, d = edges[j]
            if j == i + 1:
                dot = (a[0] - b[0]) * (d[0] - b[0]) + (a[1] - b[1]) * (d[1] - b[1])
                if orient(a, b, d) == 0 and dot > 0:
                    return True
            elif i == 0 and j == m - 1:
                dot = (c[0] - a[0]) * (b[0] - a[0]) + (c[1] - a[1]) * (b[1] - a[1])
                if orient(c, a, b) == 0 and dot > 0:
                    return True
            elif seg_meet(a, b, c, d):
                return True
    return False


def invalid_flags(geom):
    if not geom:
        return (True, False, False, False, False, False)
    rings = [r for part in geom for r in part]
    unclosed = any(len(r) > 0 and list(r[0]) != list(r[-1]) for r in rings)
    repeated = any(any(list(r[i]) == list(r[i + 1]) for i in range(len(r) - 1)) for r in rings)
    short = any(len({tuple(p) for p in clean(r)}) < 3 for r in rings)
    crossing = any(self_crosses(r) for r in rings)
    valid = not (unclosed or repeated or short or crossing)
    return (False, unclosed, repeated, short, crossing, valid)


def canonical_ring(ring):
    r = clean(ring)
    m = len(r)
    if m >= 3:
        keep = []
        for i in range(m):
            prev, p, nxt = r[i - 1], r[i], r[(i + 1) % m]
            dot = (prev[0] - p[0]) * (nxt[0] - p[0]) + (prev[1] - p[1]) * (nxt[1] - p[1])
            if not (orient(prev, p, nxt) == 0 and dot < 0):
                keep.append(p)
        r = keep
    n = len(r)
    if n == 0:
        return ()
    k = r.index(min(r))
    r = r[k:] + r[:k]
    if n >= 3 and r[1] > r[-1]:
        r = [r[0]] + r[1:][::-1]
    return tuple(tuple(p) for p in r)


def canonical(geom):
    if not geom:
        return None
    parts = []
    for part in geom:
        c = [canonical_ring(r) for r in part]
        parts.append(tuple(c[:1] + sorted(c[1:])))
    return tuple(sorted(parts))


def edge_lengths(geom):
    out = []
    for part in geom or []:
        for r in part:
            n = len(r)
            if n < 2:
                continue
            for i in range(n):
                a, b = r[i], r[(i + 1) % n]
                d = math.hypot(b[0] - a[0], b[1] - a[1])
                if d > 0:
                    out.append(d)
    return out

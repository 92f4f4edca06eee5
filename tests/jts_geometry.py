"""An independent geometry engine for tests: the JTS library that ships with Spark, called on the driver.

Geometries are read as point sets: rings closed, repeated points dropped, each
part a polygon with holes, parts united.  Geometries with a self-crossing ring
give None, since results for them are left open.
"""

from __future__ import annotations

import geometry_rules as GR


class Jts:
    def __init__(self, spark):
        jvm = spark.sparkContext._jvm
        self.reader = jvm.org.locationtech.jts.io.WKTReader()
        self.union_op = jvm.org.locationtech.jts.operation.union.UnaryUnionOp

    def geometry(self, geom):
        if not geom:
            return None
        polys = []
        for part in geom:
            rings = [GR.clean(r) for r in part if r]
            rings = [r for r in rings if len(r) >= 3]
            if not rings:
                continue
            if any(GR.self_crosses(r + [r[0]]) for r in rings):
                return None
            text = ", ".join("(" + ", ".join(f"{x!r} {y!r}" for x, y in r + [r[0]]) + ")" for r in rings)
            polys.append(self.reader.read(f"POLYGON ({text})"))
        if not polys:
            return None
        g = polys[0]
        for p in polys[1:]:
            g = g.union(p)
        return g

    def union(self, geoms):
        out = None
        for g in geoms:
            out = g if out is None else out.union(g)
        return out


def bbox(geom):
    pts = [p for part in geom or [] for r in part or [] for p in r or []]
    if not pts:
        return None
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    return min(xs), min(ys), max(xs), max(ys)


def boxes_meet(a, b):
    return a is not None and b is not None and a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]

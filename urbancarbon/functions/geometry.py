"""Polygon geometry as column expressions over ``array<array<array<array<double>>>>``.

A geometry is a list of parts; a part is a list of rings, ring 0 being the shell;
a ring is a list of (x, y) points.  Areas and lengths are built from Spark's higher-order
array functions, so they run inside the JVM next to the scan; boxes, which every spatial
join needs, ring rules and canonical forms are worked out for whole Arrow batches.

Coordinates are used as stored: no reprojection.  Differences are taken relative
to the ring's first point where that keeps products small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import Shapes
from .rings import broken_rules, canonical_rings

GEOMETRY_TYPE = "array<array<array<array<double>>>>"
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def px(p: Column) -> Column:
    return F.try_element_at(p, F.lit(1))


def py(p: Column) -> Column:
    return F.try_element_at(p, F.lit(2))


def at(arr: Column, i: Column | int) -> Column:
    """0-based array access that yields NULL out of range."""
    i = F.lit(i) if isinstance(i, int) else i
    return F.try_element_at(arr, i + F.lit(1))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Inside higher-order functions a derived array that is referenced many times
    would otherwise be recomputed at each reference.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def is_empty(geom: Column | str) -> Column:
    """NULL geometry or no part."""
    g = _c(geom)
    return g.isNull() | (F.size(g) == 0)


def rings(geom: Column | str) -> Column:
    """All rings of all parts, flattened."""
    return F.flatten(_c(geom))


def points(geom: Column | str) -> Column:
    return F.flatten(F.flatten(_c(geom)))


# --- areas -----------------------------------------------------------------


def ring_signed_area(ring: Column) -> Column:
    """Half the shoelace sum, taken relative to the first point; closing doesn't matter."""
    n = F.size(ring)
    p0 = at(ring, 0)

    def term(acc, i):
        a, b = at(ring, i), at(ring, i + 1)
        return acc + ((px(a) - px(p0)) * (py(b) - py(p0)) - (px(b) - px(p0)) * (py(a) - py(p0)))

    s = F.aggregate(F.sequence(F.lit(1), n - 2), F.lit(0.0), term)
    return F.when(n >= 3, s / 2.0).otherwise(F.lit(0.0))


def part_area(part: Column) -> Column:
    """Shell area minus hole areas."""
    def shell_minus_holes(areas):
        total = F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a)
        return F.coalesce(at(areas, 0), F.lit(0.0)) * 2.0 - total

    return let(F.transform(part, lambda r: F.abs(ring_signed_area(r))), shell_minus_holes)


def area(geom: Column | str) -> Column:
    """Planar area in layer units with holes subtracted; NULL for NULL or empty geometry."""
    g = _c(geom)
    s = F.aggregate(F.transform(g, part_area), F.lit(0.0), lambda acc, a: acc + a)
    return F.when(~is_empty(g), s)


# --- bounds and grid cells -------------------------------------------------


def bounds(geom: Column | str) -> dict[str, Column]:
    """Least and greatest x and y over every point, holes included."""
    pts = points(geom)
    xs = F.transform(pts, px)
    ys = F.transform(pts, py)
    return {"xmin": F.array_min(xs), "ymin": F.array_min(ys), "xmax": F.array_max(xs), "ymax": F.array_max(ys)}


@F.arrow_udf(T.StructType([T.StructField(side, T.DoubleType()) for side in ("xmin", "ymin", "xmax", "ymax")]))
def _box(geometry: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(v, mask=np.isnan(v)) for v in Shapes(geometry).bounds()], ["xmin", "ymin", "xmax", "ymax"])


def box(geom: Column | str) -> Column:
    """The columns xmin, ymin, xmax and ymax for a ``select``.

    They come out of a generator, so they are worked out once a row, not again wherever a later step refers to them.
    """
    return F.inline(F.array(_box(_c(geom))))


def cell_range(lo: Column, hi: Column, size: float) -> Column:
    """Every integer grid index from floor(lo / size) to floor(hi / size)."""
    return F.sequence(F.floor(lo / F.lit(float(size))), F.floor(hi / F.lit(float(size))))


# --- ring rules and canonical form -----------------------------------------

RING_RULES = ("unclosed", "repeated_points", "short_ring", "self_crossing")


@F.arrow_udf(T.StructType([T.StructField(rule, T.BooleanType()) for rule in RING_RULES]))
def _broken_rules(geometry: pa.Array) -> pa.Array:
    broken = broken_rules(geometry)
    return pa.StructArray.from_arrays([pa.array(broken[rule]) for rule in RING_RULES], list(RING_RULES))


@F.arrow_udf(T.BooleanType())
def _breaks_a_rule(geometry: pa.Array) -> pa.Array:
    return pa.array(np.any(list(broken_rules(geometry).values()), axis=0))


@F.arrow_udf(GEOMETRY)
def _canonical_rings(geometry: pa.Array) -> pa.Array:
    return canonical_rings(geometry)


def ring_flags(geom: Column | str) -> Column:
    """The columns of ``RING_RULES`` for a ``select``: whether a ring breaks each rule; false without geometry."""
    return F.inline(F.array(_broken_rules(_c(geom))))


def breaks_a_rule(geom: Column | str) -> Column:
    """Whether a ring breaks any of ``RING_RULES``; false without geometry."""
    return _breaks_a_rule(_c(geom))


def canonical_geometry(geom: Column | str) -> Column:
    """A value equal for geometries that differ only in ring start and direction, repeated
    or straight-run points, closure, and the order of holes and parts."""
    g = _c(geom)

    def shell_then_sorted_holes(canon):
        return F.when(F.size(canon) < 3, canon).otherwise(
            F.concat(F.slice(canon, 1, 1), F.array_sort(F.slice(canon, 2, F.greatest(F.size(canon) - 1, F.lit(0))))))

    return F.when(~is_empty(g), F.array_sort(F.transform(_canonical_rings(g), shell_then_sorted_holes)))


# --- edges -----------------------------------------------------------------


def ring_edge_lengths(ring: Column) -> Column:
    """Lengths of every edge of the ring read as closed, zero-length edges left out."""
    n = F.size(ring)
    lengths = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                          lambda i: F.hypot(px(at(ring, F.pmod(i + 1, n))) - px(at(ring, i)),
                                            py(at(ring, F.pmod(i + 1, n))) - py(at(ring, i))))
    return F.when(n >= 2, F.filter(lengths, lambda x: x > 0)).otherwise(F.array().cast("array<double>"))


def edge_lengths(geom: Column | str) -> Column:
    return F.flatten(F.transform(rings(geom), ring_edge_lengths))

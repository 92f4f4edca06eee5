"""Ring rules and canonical forms of whole batches against the plain rules, and how often the jobs work them out."""

from __future__ import annotations

import random

import geometry_rules as R
import pyarrow as pa

from urbancarbon.functions import rings as K

GEOMETRY = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


def _rings(rng, count):
    """Made-up rings on a small lattice, so that many repeat points, fold back or cross themselves."""
    return [[[[float(rng.randint(0, 4)), float(rng.randint(0, 4))] for _ in range(rng.randint(0, 9))]] for _ in range(count)]


def test_broken_rules_are_those_of_single_rings():
    shapes = [[part] for part in _rings(random.Random(1), 2000)]
    got = K.broken_rules(pa.array([*shapes, None, []], GEOMETRY))
    want = [R.invalid_flags(s)[1:5] for s in shapes] + [(False,) * 4] * 2
    assert list(zip(*(v.tolist() for v in got.values()), strict=True)) == want


def test_canonical_rings_do_not_depend_on_start_direction_or_closing():
    rng = random.Random(2)
    shapes = [[part] for part in _rings(rng, 2000) if len(R.clean(part[0])) > 2]

    def other_way(ring):
        ring = R.clean(ring)
        k = rng.randrange(len(ring))
        ring = ring[k:] + ring[:k]
        return (ring + ring[:1])[::rng.choice([1, -1])]

    turned = [[[other_way(part[0])] for part in s] for s in shapes]
    assert K.canonical_rings(pa.array(shapes, GEOMETRY)).equals(K.canonical_rings(pa.array(turned, GEOMETRY)))

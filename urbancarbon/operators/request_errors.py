"""Every broken field of a refused request, with its place and what is wrong.

The rules are those of ``operators.requests``; there a request is only accepted or refused.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .requests import BYTE_ORDER_MARK

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _fits(value, bits: int) -> bool:
    return isinstance(value, int) and not isinstance(value, bool) and -(1 << bits) <= value < 1 << bits


def _is_rings(value) -> bool:
    return isinstance(value, list) and all(
        isinstance(ring, list) and all(isinstance(point, list) and all(map(_is_number, point)) for point in ring) for ring in value)


def _is_height(value) -> bool:
    return _is_number(value) or isinstance(value, str) and bool(DECIMAL.fullmatch(value.strip()))


def _is_text(value) -> bool:
    return isinstance(value, str)


FEATURE = {
    "type": _is_text,
    "id": lambda v: _fits(v, 63),
    "geometry": {"type": _is_text, "coordinates": _is_rings},
    "properties": {"name": _is_text, "address": _is_text, "function": _is_text, "height": _is_height,
                   "year_of_construction": lambda v: _fits(v, 63)},
}
COLLECTION = {"type": _is_text, "features": [FEATURE]}


def broken_fields(value, rule, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and reason (``missing``, ``unknown`` or ``type``) of every field that breaks ``rule``.

    A rule is a test of a value, the rules of an object's exact keys, or a list with the rule of every element.
    """
    inside = f"{path}." if path else ""
    if isinstance(rule, dict) and isinstance(value, dict):
        yield from ((inside + key, "missing") for key in rule.keys() - value.keys())
        for key, part in value.items():
            yield from broken_fields(part, rule[key], inside + key) if key in rule else [(inside + key, "unknown")]
    elif isinstance(rule, list) and isinstance(value, list):
        for position, part in enumerate(value):
            yield from broken_fields(part, rule[0], f"{inside}{position}")
    elif isinstance(rule, (dict, list)) or not rule(value):
        yield path, "type"


def request_field_errors(refused: DataFrame) -> DataFrame:
    """One row per broken field of the requests (``request_id``, ``payload``) whose JSON is valid but breaks the rules."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request_id, payload in zip(*batch.columns, strict=True):
                found = list(broken_fields(json.loads(payload.as_py().removeprefix(BYTE_ORDER_MARK)), COLLECTION))
                yield pa.RecordBatch.from_pydict({
                    "request_id": pa.array([request_id.as_py()] * len(found), pa.int64()),
                    "path": pa.array([path for path, _ in found], pa.string()), "reason": pa.array([reason for _, reason in found], pa.string())})

    return refused.select("request_id", "payload").mapInArrow(check, "request_id long, path string, reason string")

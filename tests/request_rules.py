"""A plain-Python statement of the request rules, used to check the Spark jobs.

It reads each payload with the standard ``json`` module and walks it by hand, one
request at a time.  It is slow and only meant for small test tables.
"""

from __future__ import annotations

import json
import re

DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _reject_constant(name):
    raise ValueError(name)


def _unique_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _height(x):
    if _is_num(x):
        return float(x)
    if isinstance(x, str):
        t = x.strip()
        if DECIMAL_TEXT.match(t):
            return float(t)
    return None


def _feature(f):
    if not isinstance(f, dict) or sorted(f) != ["geometry", "id", "properties", "type"]:
        return None
    g, p = f["geometry"], f["properties"]
    if not isinstance(f["type"], str) or not _is_int(f["id"]):
        return None
    if not isinstance(g, dict) or sorted(g) != ["coordinates", "type"] or not isinstance(g["type"], str):
        return None
    c = g["coordinates"]
    if not (isinstance(c, list) and all(isinstance(r, list) and all(
            isinstance(pt, list) and all(_is_num(v) for v in pt) for pt in r) for r in c)):
        return None
    if not isinstance(p, dict) or sorted(p) != ["address", "function", "height", "name", "year_of_construction"]:
        return None
    if not all(isinstance(p[k], str) for k in ("name", "address", "function")):
        return None
    h = _height(p["height"])
    if h is None or not _is_int(p["year_of_construction"]):
        return None
    return (f["id"], p["name"], p["address"], p["function"], h, p["year_of_construction"], g["type"],
            [[[float(v) for v in pt] for pt in r] for r in c])


def check(payload: str, export_format):
    """(stage or None, list of typed features) for one request."""
    text = payload[1:] if payload.startswith("﻿") else payload
    try:
        doc = json.loads(text, object_pairs_hook=_unique_pairs, parse_constant=_reject_constant)
    except ValueError:
        return "parse", None
    if not isinstance(doc, dict) or sorted(doc) != ["features", "type"] or not isinstance(doc["type"], str) \
            or not isinstance(doc["features"], list):
        return "schema", None
    feats = [_feature(f) for f in doc["features"]]
    if any(f is None for f in feats):
        return "schema", None
    if export_format is not None and export_format.strip().lower() not in ("", "csv"):
        return "format", feats
    return None, feats

"""Emission requests: parsing, validation, fingerprints and de-duplication.

A request is one GeoJSON FeatureCollection held as text in a ``payload`` column.
Everything here is a column expression over that text: each feature is parsed into
Spark's ``VARIANT`` type, checked field by field with higher-order functions and
turned into a typed struct, all inside the JVM.  A request is checked
as one row, so validating it needs no shuffle however many features it holds.

Rules (a request is accepted only if every rule holds):

* one leading byte-order mark is ignored; the rest must be one JSON value
  (stage ``parse``);
* the value is an object with exactly a string ``type`` and an array
  ``features``; each feature has exactly a string ``type``, an integer ``id``, a
  ``geometry`` with exactly a string ``type`` and ``coordinates`` given as rings
  of points of numbers (three levels of arrays), and ``properties`` with exactly
  the strings ``name``, ``address`` and ``function``, a ``height`` that is a
  number or text holding a decimal number, and an integer
  ``year_of_construction``; one bad feature rejects its request (stage
  ``schema``);
* ``export_format``, trimmed and lower-cased, is NULL, empty or ``csv``
  (stage ``format``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import DECIMAL_TEXT, trim_white_space

BYTE_ORDER_MARK = "﻿"
# Version tag hashed into every fingerprint, so that a change in how requests are
# assessed never reuses results saved under an older rule.
FINGERPRINT_NAMESPACE = "urbancarbon.emissions.v1"

COLLECTION_KEYS = ["features", "type"]
FEATURE_KEYS = ["geometry", "id", "properties", "type"]
GEOMETRY_KEYS = ["coordinates", "type"]
PROPERTY_KEYS = ["address", "function", "height", "name", "year_of_construction"]

FEATURE_COLUMNS = [
    "request_id", "feature_pos", "feature_id", "name", "address", "function", "height",
    "year_of_construction", "geometry_type", "coordinates", "received_at",
]


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == "STRING", F.lit(False))


def _is_integer(v: Column) -> Column:
    return F.coalesce(_kind(v) == "BIGINT", F.lit(False))


def _is_number(v: Column) -> Column:
    return F.coalesce(_kind(v).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.lit(False))


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _has_exactly(obj: Column, keys: list[str]) -> Column:
    want = F.array(*(F.lit(k) for k in sorted(keys)))
    return F.coalesce(F.array_sort(F.map_keys(obj)) == want, F.lit(False))


def _string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def strip_byte_order_mark(payload: Column) -> Column:
    """The text without one leading U+FEFF."""
    return F.when(payload.startswith(BYTE_ORDER_MARK), F.substr(payload, F.lit(2))).otherwise(payload)


# Accept standard JSON only, as the VARIANT parser does.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else, whatever its size.

    As the first element of an array that ends with the text's own hash, it must be
    followed by exactly that element; text after the value could not contain the hash.
    """
    mark = F.md5(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(pair) == 2) & (F.element_at(pair, 2) == mark), F.lit(False))


# Compact JSON of an array holding only numbers: brackets, commas and number characters.
NUMBERS_ONLY = r"^[-+0-9eE.,\[\]]*$"


def _coordinates(v: Column) -> tuple[Column, Column]:
    """(valid, typed) for a coordinates value: rings of points of numbers.

    The cast to three levels of arrays of doubles gives NULL wherever a level or
    a leaf does not fit; text, booleans and nulls among the numbers are caught
    by one pattern over the value's compact JSON instead of a check per number.
    """
    typed = F.try_variant_get(v, "$", "array<array<array<double>>>")
    ok = typed.isNotNull() & F.forall(
        typed, lambda r: r.isNotNull() & F.forall(
            r, lambda p: p.isNotNull() & F.forall(p, lambda x: x.isNotNull()))) & F.to_json(v).rlike(NUMBERS_ONLY)
    return F.coalesce(ok, F.lit(False)), typed


def _height(v: Column) -> Column:
    text = trim_white_space(_string(v))
    return F.when(_is_number(v), F.try_variant_get(v, "$", "double")).when(
        _is_string(v) & F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False)), text.try_cast("double"))


def _feature(f: Column) -> Column:
    """A typed feature struct with ``ok`` telling whether it follows every rule.

    Each nested object is converted once and handed on as a lambda variable,
    since expressions inside higher-order functions are not shared.
    """
    def build(fm: Column, gm: Column, pm: Column, coords: Column) -> Column:
        coords_ok, coords_typed = coords["ok"], coords["typed"]
        height = _height(pm["height"])
        ok = (_has_exactly(fm, FEATURE_KEYS) & _is_string(fm["type"]) & _is_integer(fm["id"])
              & _has_exactly(gm, GEOMETRY_KEYS) & _is_string(gm["type"]) & coords_ok
              & _has_exactly(pm, PROPERTY_KEYS) & _is_string(pm["name"]) & _is_string(pm["address"])
              & _is_string(pm["function"]) & height.isNotNull() & _is_integer(pm["year_of_construction"]))
        return F.struct(
            F.coalesce(ok, F.lit(False)).alias("ok"),
            _string(fm["type"]).alias("type"),
            F.try_variant_get(fm["id"], "$", "bigint").alias("id"),
            _string(gm["type"]).alias("geometry_type"),
            coords_typed.alias("coordinates"),
            _string(pm["name"]).alias("name"),
            _string(pm["address"]).alias("address"),
            _string(pm["function"]).alias("function"),
            height.alias("height"),
            F.try_variant_get(pm["year_of_construction"], "$", "int").alias("year_of_construction"),
        )

    def with_coords(fm, gm, pm):
        ok, typed = _coordinates(gm["coordinates"])
        return _let(F.struct(ok.alias("ok"), typed.alias("typed")), lambda c: build(fm, gm, pm, c))

    return _let(_as_object(f), lambda fm: _let(_as_object(fm["geometry"]), lambda gm: _let(
        _as_object(fm["properties"]), lambda pm: with_coords(fm, gm, pm))))


def export_format_ok(export_format: Column) -> Column:
    fmt = F.lower(trim_white_space(export_format))
    return export_format.isNull() | fmt.isin("", "csv")


def wants_csv(export_format: Column) -> Column:
    return F.coalesce(F.lower(trim_white_space(export_format)) == "csv", F.lit(False))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Check every request and type its features.

    Adds ``stage`` (NULL when accepted, else ``parse``, ``schema`` or ``format``,
    the first failed check) and ``features``, the typed feature array of an
    accepted or schema-valid body.  Other columns of ``requests`` stay.
    """
    text = strip_byte_order_mark(F.col("payload"))
    # A VARIANT has a size limit, so each feature becomes one of its own, never the whole payload.
    body = F.from_json("_text", "type variant, features array<variant>", STRICT_JSON)
    checked = (requests.withColumn("_text", text).withColumn("_body", body)
               .withColumn("_features", F.transform("_body.features", _feature)))
    keys = F.array_sort(F.json_object_keys("_text")) == F.array(*map(F.lit, COLLECTION_KEYS))
    parse_ok = _is_one_value(F.col("_text"))
    body_ok = parse_ok & (F.coalesce(keys, F.lit(False)) & _is_string(F.col("_body.type")) & F.col("_features").isNotNull()
                          & F.coalesce(F.forall("_features", lambda x: x["ok"]), F.lit(False)))
    stage = (F.when(~parse_ok, F.lit("parse")).when(~body_ok, F.lit("schema"))
             .when(~export_format_ok(F.col("export_format")), F.lit("format")))
    out = checked.withColumn("stage", stage).withColumn(
        "features", F.when(body_ok, F.col("_features")))
    return out.withColumn("collection_type", F.when(body_ok, _string(F.col("_body.type")))).drop(
        "_text", "_body", "_features")


def accepted_features(parsed: DataFrame) -> DataFrame:
    """One row per feature of each accepted request, numbered from 0 in payload order."""
    acc = parsed.where(F.col("stage").isNull())
    rows = acc.select("request_id", "received_at", F.posexplode("features").alias("feature_pos", "f"))
    return rows.select(
        "request_id", F.col("feature_pos").cast("int").alias("feature_pos"),
        F.col("f.id").alias("feature_id"), F.col("f.name").alias("name"), F.col("f.address").alias("address"),
        F.col("f.function").alias("function"), F.col("f.height").alias("height"),
        F.col("f.year_of_construction").alias("year_of_construction"),
        F.col("f.geometry_type").alias("geometry_type"), F.col("f.coordinates").alias("coordinates"),
        "received_at",
    )


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """One row per refused request with the first check it fails."""
    return parsed.where(F.col("stage").isNotNull()).select("request_id", "stage", "received_at")


def fingerprint(parsed: DataFrame) -> Column:
    """SHA-256 of the validated content in a canonical JSON form.

    The typed values are hashed, so key order, white space, a byte-order mark and a
    height given as text or number do not change it; feature order and text case do.
    """
    features = F.transform("features", lambda f: F.struct(
        f["type"].alias("type"), f["id"].alias("id"),
        F.struct(f["geometry_type"].alias("type"), f["coordinates"].alias("coordinates")).alias("geometry"),
        F.struct(f["name"].alias("name"), f["address"].alias("address"), f["function"].alias("function"),
                 f["height"].alias("height"), f["year_of_construction"].alias("year_of_construction"))
        .alias("properties")))
    content = F.struct(F.lit(FINGERPRINT_NAMESPACE).alias("namespace"), F.col("collection_type").alias("type"),
                       features.alias("features"))
    return F.sha2(F.to_json(content), 256)


def accepted_requests(parsed: DataFrame) -> DataFrame:
    """Accepted requests with their fingerprint and feature count."""
    return parsed.where(F.col("stage").isNull()).select(
        "request_id", "received_at", "export_format", fingerprint(parsed).alias("fingerprint"),
        F.size("features").cast("bigint").alias("n_features"), "features", "collection_type")


def dedupe_requests(accepted: DataFrame) -> DataFrame:
    """One row per distinct content: first request, arrivals and feature count.

    A plain aggregate: each partition combines its copies before the shuffle, so
    a content repeated by a large share of the requests costs one row per partition.
    """
    return accepted.groupBy("fingerprint").agg(
        F.min("request_id").alias("first_request_id"),
        F.count(F.lit(1)).alias("n_arrivals"),
        F.max("n_features").alias("n_features"),
    ).select("first_request_id", "fingerprint", "n_arrivals", "n_features")


def manifest_rows(accepted: DataFrame) -> DataFrame:
    """Manifest content per distinct request: records, first arrival and CSV wish."""
    return accepted.groupBy("fingerprint").agg(
        F.min("request_id").alias("first_request_id"),
        F.max("n_features").alias("records"),
        F.min_by("received_at", "request_id").alias("created_at"),
        F.bool_or(wants_csv(F.col("export_format"))).alias("has_csv_report"),
    ).select(
        "first_request_id", "fingerprint", "records", "created_at", "has_csv_report",
        F.concat(F.lit("emissions_report_"), F.substring("fingerprint", 1, 12), F.lit(".csv")).alias("report_name"),
    )

"""GeoJSON collections of any size: one file is written once and read by many tasks, each taking a range of its bytes.

A byte range may begin anywhere, so whether it begins inside a text, and how deep inside the document, is not known from
its own bytes.  A first pass therefore notes for every range what it changes: whether it holds an odd number of quotes, and
how much deeper it ends, for a range that begins inside a text and for one that does not.  Added up in order, these few
numbers tell where every range really begins.  The second pass then reads the features, each in the range where it begins.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions.geometry import GEOMETRY
from .files import data_files, open_store
from .layers import feature_json

RANGE_BYTES = 64 << 20
CHUNK_BYTES = 4 << 20

ESCAPE = re.compile(rb"\\.", re.DOTALL)
QUOTE, OPEN = 0x22, 0x7B
DEPTH_CHANGE = np.zeros(256, np.int8)
DEPTH_CHANGE[list(b"[{")] = 1
DEPTH_CHANGE[list(b"]}")] = -1
BLANK = np.zeros(256, bool)
BLANK[list(b" \t\r\n")] = True
IN_ARRAY = np.zeros(256, bool)  # what stands before an element of an array; a member's value follows a colon
IN_ARRAY[list(b"[,")] = True
#: Depth of a feature: within the collection, and its array of features.
FEATURE_DEPTH = 3


@dataclass
class ByteRange(InputPartition):
    """Bytes ``start`` to ``end`` of a file; where known, what they begin in, and how many features begin before."""

    path: str
    start: int
    end: int
    in_text: bool = False
    depth: int = 0
    features_before: int = 0


def byte_ranges(path: str, range_bytes: int = RANGE_BYTES) -> list[ByteRange]:
    return [ByteRange(name, at, min(at + range_bytes, size)) for name, size in data_files(path) for at in range(0, size, range_bytes)]


def _last_before(file: pa.NativeFile, at: int, skip: bytes) -> tuple[bytes, int]:
    """The last byte before ``at`` that is not in ``skip`` (empty at the file's start), and how many were skipped."""
    skipped, size = 0, 64
    while at > 0:
        size = min(at, 2 * size)
        file.seek(at - size)
        data = file.read(size)
        kept = data.rstrip(skip)
        skipped += size - len(kept)
        if kept:
            return kept[-1:], skipped
        at -= size
    return b"", skipped


def _chunks(file: pa.NativeFile, start: int, end: int | None = None) -> Iterator[tuple[bytes, np.ndarray]]:
    """Consecutive bytes, as they are, and with escaped characters blanked out."""
    _, slashes = _last_before(file, start, b"\\")
    escaped = slashes % 2 == 1
    file.seek(start)
    while end is None or start < end:
        data = file.read(CHUNK_BYTES if end is None else min(CHUNK_BYTES, end - start))
        if not data:
            return
        start += len(data)
        plain = b"_" + data[1:] if escaped else data
        plain = ESCAPE.sub(b"__", plain) if b"\\" in plain else plain
        escaped = plain.endswith(b"\\")
        yield data, np.frombuffer(plain, np.uint8)


def _begins_element(data: np.ndarray, at: np.ndarray, before: bytes) -> np.ndarray:
    """Whether the values at these places are elements of an array; ``before`` is what stood before the data."""
    at = at - 1
    while (blank := (at >= 0) & BLANK[data[at]]).any():
        at = at - blank
    first = before in (b"[", b",") if before else False
    return np.where(at >= 0, IN_ARRAY[data[at]], first)


def _last_of(data: np.ndarray, before: bytes) -> bytes:
    """The last byte of the data that is not blank, or ``before``."""
    for size in (256, len(data)):
        found = np.flatnonzero(~BLANK[data[-size:]])
        if len(found):
            return bytes([data[-size:][found[-1]]])
    return before


def survey(part: ByteRange) -> list[dict]:
    """What a range changes if it begins outside a text, and if it begins inside one.

    ``opened`` counts the objects that are elements of arrays by their depth, from that of the range's first byte.
    """
    store, name = open_store(part.path)
    found = [{"in_text": in_text, "depth": 0, "opened": Counter()} for in_text in (False, True)]
    with store.open_input_file(name) as file:
        before, _ = _last_before(file, part.start, b" \t\r\n")
        for _, data in _chunks(file, part.start, part.end):
            quotes = np.bitwise_xor.accumulate(data == QUOTE)
            change, braces = DEPTH_CHANGE[data], np.flatnonzero(data == OPEN)
            braces = braces[_begins_element(data, braces, before)]
            for state in found:
                outside = quotes == state["in_text"]
                depth = state["depth"] + np.cumsum(np.where(outside, change, 0), dtype=np.int64)
                state["opened"].update(depth[braces[outside[braces]]].tolist())
                state["depth"] = int(depth[-1])
                state["in_text"] ^= bool(quotes[-1])
            before = _last_of(data, before)
    return found


def locate(ranges: list[ByteRange], surveys: list[list[dict]]) -> list[ByteRange]:
    """The ranges with what each begins in, from the surveys of all ranges in order."""
    path, known = None, []
    for part, found in zip(ranges, surveys, strict=True):
        if part.path != path:
            path, in_text, depth, features = part.path, False, 0, 0
        known.append(ByteRange(part.path, part.start, part.end, in_text, depth, features))
        change = found[in_text]
        features += change["opened"][FEATURE_DEPTH - depth]
        in_text, depth = change["in_text"], depth + change["depth"]
    return known


def features_of(part: ByteRange) -> Iterator[tuple[int, bytes]]:
    """Position in the file and text of every feature that begins in the range."""
    store, name = open_store(part.path)
    in_text, depth, position = part.in_text, part.depth, part.features_before
    held: list[bytes] = []  # the beginning of a feature that goes on in the next chunk
    with store.open_input_file(name) as file:
        before, _ = _last_before(file, part.start, b" \t\r\n")
        at = part.start
        for raw, data in _chunks(file, part.start):
            quotes = np.bitwise_xor.accumulate(data == QUOTE)
            change = np.where(quotes == in_text, DEPTH_CHANGE[data], 0)
            deep = depth + np.cumsum(change, dtype=np.int64)
            begins = np.flatnonzero((change > 0) & (data == OPEN) & (deep == FEATURE_DEPTH))
            begins = begins[_begins_element(data, begins, before) & (at + begins < part.end)]
            ends = np.flatnonzero((change < 0) & (deep == FEATURE_DEPTH - 1)) + 1
            if held:
                if not len(ends):
                    held.append(raw)
                else:
                    yield position, b"".join([*held, raw[: ends[0]]])
                    position, held = position + 1, []
            last = np.searchsorted(ends, begins, "right")
            for begin, k in zip(begins.tolist(), last.tolist(), strict=True):
                if k == len(ends):
                    held = [raw[begin:]]
                else:
                    yield position, raw[begin : ends[k]]
                    position += 1
            at += len(raw)
            in_text, depth, before = in_text ^ bool(quotes[-1]), int(deep[-1]), _last_of(data, before)
            if at >= part.end and not held:
                return


class FeatureSource(DataSource):
    """Features of located byte ranges, one task each: the file, the feature's position in it from 0, and its text."""

    @classmethod
    def name(cls) -> str:
        return "geojson_features"

    def schema(self) -> str:
        return "path string, feature_pos long, feature string"

    def reader(self, schema) -> DataSourceReader:
        return FeatureReader([ByteRange(**part) for part in json.loads(self.options["ranges"])])


class FeatureReader(DataSourceReader):
    def __init__(self, ranges: list[ByteRange]):
        self.ranges = ranges

    def partitions(self) -> list[ByteRange]:
        return self.ranges

    def read(self, part: ByteRange | None) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in features_of(part) if part else ():  # without any range there is one task, and nothing to read
            rows.append(row)
            size += len(row[1])
            if size > CHUNK_BYTES:
                yield self._batch(part.path, rows)
                rows, size = [], 0
        if rows:
            yield self._batch(part.path, rows)

    @staticmethod
    def _batch(path: str, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        positions, texts = zip(*rows, strict=True) if rows else ((), ())
        columns = [pa.repeat(pa.scalar(path, pa.string()), len(rows)), pa.array(positions, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["path", "feature_pos", "feature"])


def read_features(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every feature of the GeoJSON collections at ``path`` (a file or a folder) as text.

    Columns: ``path``, ``feature_pos`` (from 0 in file order) and ``feature``.  A large file is read by many tasks, and where
    it is divided makes no difference.  One row per range of ``range_bytes`` comes to the driver.
    """
    ranges = byte_ranges(path, range_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"id": numbers, "found": [json.dumps([{**s, "opened": list(s["opened"].items())} for s in survey(ranges[n])]) for n in numbers]})

    surveys = []
    if ranges:
        rows = spark.range(0, len(ranges), 1, len(ranges)).mapInArrow(run, "id long, found string").collect()
        surveys = [[{**s, "opened": Counter(dict(s["opened"]))} for s in json.loads(row.found)] for row in sorted(rows)]
    spark.dataSource.register(FeatureSource)
    return spark.read.format("geojson_features").option("ranges", json.dumps([asdict(part) for part in locate(ranges, surveys)])).load()


def _multipolygon(geometry: str) -> Column:
    """A geometry whose coordinates are JSON text, as a multipolygon; a Polygon becomes one part."""
    kind, coordinates = F.col(f"{geometry}.type"), F.col(f"{geometry}.coordinates")
    return (F.when(kind == "Polygon", F.array(F.from_json(coordinates, "array<array<array<double>>>")))
            .when(kind == "MultiPolygon", F.from_json(coordinates, GEOMETRY)))


def _parsed(features: DataFrame, properties: str) -> DataFrame:
    # Polygon and MultiPolygon nest to different depths, so coordinates stay text until the type is known.
    schema = f"id long, geometry struct<type: string, coordinates: string>, properties {properties}"
    return features.withColumn("f", F.from_json("feature", schema))


def read_geojson(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """GeoJSON collections as one row per feature, whatever their properties.

    Columns: ``path``, ``feature_pos`` (from 0 in file order), ``id``, ``geometry`` as a multipolygon and ``properties`` as text.
    """
    found = _parsed(read_features(spark, path, range_bytes), "map<string, string>")
    return found.select("path", F.col("feature_pos").cast("int").alias("feature_pos"), "f.id", _multipolygon("f.geometry").alias("geometry"), "f.properties")


def read_layer(spark: SparkSession, path: str, properties: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """A layer from GeoJSON collections: ``fid``, the named and typed ``properties`` as columns, and ``geometry``."""
    found = _parsed(read_features(spark, path, range_bytes), f"struct<{properties}>")
    return found.select(F.col("f.id").alias("fid"), "f.properties.*", _multipolygon("f.geometry").alias("geometry"))


def write_collection(layer: DataFrame, path: str, id_col: str = "fid", geometry: str = "geometry") -> str:
    """Write a layer as one file, below ``path``, that holds a single GeoJSON FeatureCollection, a feature a line.

    Features become text in parallel; only the text passes through the task that writes the file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = ""
        yield pa.RecordBatch.from_pydict({"value": ['{"type": "FeatureCollection", "features": [']})
        for batch in batches:
            lines = []
            for feature in batch.column(0).drop_null().to_pylist():
                lines.append(mark + feature)
                mark = ","
            yield pa.RecordBatch.from_pydict({"value": pa.array(lines, pa.string())})
        yield pa.RecordBatch.from_pydict({"value": ["]}"]})

    # One row without a feature has the file written for an empty layer too.
    features = feature_json(layer, id_col, geometry).union(layer.sparkSession.range(1).select(F.lit(None).cast("string")))
    features.repartition(1).mapInArrow(run, "value string").write.option("compression", "none").text(path)
    return path

"""Polygon layer files: recursive discovery, line-delimited GeoJSON and per-feature folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import GEOMETRY

# Coordinate system assumed for the city layers when none is given: a projected
# plane in metres.
DEFAULT_CRS = "EPSG:32188"


LAYER_NAME = r"([^/]+?)\.parquet(?:/|$)"


def layer_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path and name of every layer below ``folder``, in path order.

    A layer is a ``<name>.parquet`` file or a folder of part files so named.  Only file
    names are read, and one short row per layer comes to the driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(folder).select("path"))
    root = F.regexp_extract("path", r"^(.*?/[^/]+?\.parquet)(?:/|$)", 1)
    found = files.select(root.alias("layer"), F.regexp_extract("path", LAYER_NAME, 1).alias("name")).distinct()
    return {row["layer"]: row["name"] for row in found.orderBy("layer").collect()}


def read_layer_tree(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Every layer below ``folder`` in one scan, schemas merged by column name.

    ``layer`` is the layer's name and ``path`` the full path of the file a row comes from;
    sorting on ``path`` gives folder-then-name order.  ``names`` restricts the scan to
    those layers.
    """
    paths = [path for path, name in layer_paths(spark, folder).items() if names is None or name in names]
    df = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(*paths)
    path = F.col("_metadata.file_path")
    return df.select(F.regexp_extract(path, LAYER_NAME, 1).alias("layer"), path.alias("path"), *df.columns)


def feature_json(layer: DataFrame, id_col: str = "fid", geometry: str = "geometry") -> DataFrame:
    """One GeoJSON Feature per row as text; every other column goes into ``properties``."""
    props = [c for c in layer.columns if c not in (id_col, geometry)]
    geom = F.when(F.col(geometry).isNotNull(),
                  F.struct(F.lit("MultiPolygon").alias("type"), F.col(geometry).alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), F.col(id_col).alias("id"), geom.alias("geometry"),
                       F.struct(*props).alias("properties"))
    return layer.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def write_geojson_lines(layer: DataFrame, path: str, id_col: str = "fid", geometry: str = "geometry") -> str:
    feature_json(layer, id_col, geometry).write.option("compression", "none").text(path)
    return path


FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", GEOMETRY),
    ])),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
])


def read_geojson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Features written one per line: id, geometry type, coordinates and properties as text."""
    f = spark.read.text(path).select(F.from_json("value", FEATURE_SCHEMA).alias("f"))
    return f.select(F.col("f.id").alias("fid"), F.col("f.geometry.type").alias("geometry_type"),
                    F.col("f.geometry.coordinates").alias("coordinates"), F.col("f.properties").alias("properties"))


def with_crs(layer: DataFrame, crs: str = DEFAULT_CRS, geometry: str = "geometry") -> DataFrame:
    """Record the coordinate system as metadata on the geometry column; coordinates are unchanged."""
    return layer.withMetadata(geometry, {"crs": crs})


def write_per_feature(layer: DataFrame, key: str, path: str, crs: str = DEFAULT_CRS) -> str:
    """Write each ``key`` value as its own folder ``<path>/<key>=<value>``, with the CRS recorded."""
    with_crs(layer, crs).write.partitionBy(key).parquet(path)
    return path

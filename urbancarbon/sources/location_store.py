"""A layer stored by location, so that the features near a place come from a few files.

Features are sorted along a curve through the plane that keeps neighbours together, and each file takes a stretch of it.  A
small table beside the files holds the bounds of each, and only files whose bounds meet the place asked for are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G

ROWS_PER_FILE = 250_000
LEAST_FILES = 16
CURVE_BITS = 16
BOUNDS = {"xmin": "_xmin", "ymin": "_ymin", "xmax": "_xmax", "ymax": "_ymax"}


def _every_other_bit(number: Column) -> Column:
    """The bits of a number below ``2 ** CURVE_BITS``, with a zero between each two."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        number = (number.bitwiseOR(F.shiftleft(number, shift))).bitwiseAND(F.lit(mask).cast("long"))
    return number


def write_by_location(layer: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Store all features of ``layer``, those without geometry too, below ``path``."""
    located = layer.where(~G.is_empty("geometry")).select("*", G.box("geometry")).withColumnsRenamed(BOUNDS)
    box = located.agg(F.min("_xmin").alias("xmin"), F.min("_ymin").alias("ymin"), F.max("_xmax").alias("xmax"), F.max("_ymax").alias("ymax"), F.count("*").alias("rows")).first()
    files = max(LEAST_FILES, -(-box.rows // rows_per_file))

    def place(axis: str) -> Column:
        low, high = box[f"{axis}min"], box[f"{axis}max"]
        middle = (F.col(f"_{axis}min") + F.col(f"_{axis}max")) / 2
        return F.floor((middle - F.lit(low or 0.0)) / F.lit(((high or 0.0) - (low or 0.0)) or 1.0) * (2**CURVE_BITS - 1)).cast("long")

    curve = _every_other_bit(place("x")).bitwiseOR(F.shiftleft(_every_other_bit(place("y")), 1))
    nowhere = layer.where(G.is_empty("geometry")).withColumns({name: F.lit(None).cast("double") for name in BOUNDS.values()})
    rows = located.withColumn("_curve", curve).unionByName(nowhere.withColumn("_curve", F.lit(-1).cast("long")))
    rows.repartitionByRange(files, "_curve").sortWithinPartitions("_curve").drop("_curve").write.parquet(f"{path}/features")
    stored = layer.sparkSession.read.parquet(f"{path}/features").groupBy(F.col("_metadata.file_path").alias("file"))
    stored.agg(F.min("_xmin").alias("_xmin"), F.min("_ymin").alias("_ymin"),
               F.max("_xmax").alias("_xmax"), F.max("_ymax").alias("_ymax")).coalesce(1).write.parquet(f"{path}/bounds")
    return path


def files_near(spark: SparkSession, path: str, box: tuple[float, float, float, float]) -> list[str]:
    """The files of a store that may hold features meeting the box (xmin, ymin, xmax, ymax)."""
    return [row.file for row in spark.read.parquet(f"{path}/bounds").where(_meets(box)).select("file").sort("file").collect()]


def read_near(spark: SparkSession, path: str, box: tuple[float, float, float, float]) -> DataFrame:
    """Stored features whose bounds meet the box; all other files stay unread."""
    files = files_near(spark, path, box)
    found = spark.read.parquet(*files) if files else spark.read.parquet(f"{path}/features").limit(0)
    return found.where(_meets(box)).drop(*BOUNDS.values())


def _meets(box: tuple[float, float, float, float]) -> Column:
    xmin, ymin, xmax, ymax = map(F.lit, box)
    return (F.col("_xmin") <= xmax) & (F.col("_xmax") >= xmin) & (F.col("_ymin") <= ymax) & (F.col("_ymax") >= ymin)

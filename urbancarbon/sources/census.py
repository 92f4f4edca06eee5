"""Census files: CSV in the Windows-1252 code page, read without a special character set.

Spark's CSV reader accepts ISO-8859-1 everywhere; the two code pages differ only
in bytes 0x80 to 0x9F, which ISO-8859-1 maps to control characters.  Those are
translated afterwards to the characters Windows-1252 gives them, and undefined
bytes become U+FFFD, as a decoder replacing bad bytes would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _cp1252_upper_half() -> tuple[str, str]:
    """Characters of bytes 0x80-0x9F read as ISO-8859-1, and as Windows-1252."""
    latin = "".join(chr(b) for b in range(0x80, 0xA0))
    windows = "".join(bytes([b]).decode("cp1252", errors="replace") for b in range(0x80, 0xA0))
    return latin, windows


def read_census(spark: SparkSession, path: str, text_columns: list[str] | None = None) -> DataFrame:
    """A census CSV with a header line; text columns are fixed up to Windows-1252 characters."""
    df = spark.read.option("header", "true").option("encoding", "ISO-8859-1").csv(path)
    latin, windows = _cp1252_upper_half()
    cols = text_columns if text_columns is not None else df.columns
    return df.select(*(F.translate(F.col(c), latin, windows).alias(c) if c in cols else F.col(c)
                       for c in df.columns))

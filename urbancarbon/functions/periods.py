"""Construction periods of the archetype catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive year bands of the catalogue, as (first year, last year, label).
PERIOD_BANDS = (
    [(1000, 1900, "1000_1900")]
    + [(y, y + 9, f"{y}_{y + 9}") for y in range(1901, 2002, 10)]
    + [(2011, 2016, "2011_2016"), (2017, 2019, "2017_2019"), (2020, 3000, "2020_3000")]
)


def construction_period(year: Column | str) -> Column:
    """Label of the band holding ``year``; NULL when the year is NULL or outside all bands."""
    y = F.col(year) if isinstance(year, str) else year
    expr = None
    for lo, hi, label in PERIOD_BANDS:
        cond = y.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

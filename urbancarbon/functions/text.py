"""Column expressions over text fields: postal prefixes, labels and numeric text.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation.  ``(?U)`` makes Java's ``\\s`` match Unicode white space such as the
no-break space, which plain ``\\s`` misses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"(?U)\s+"
EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"
# A decimal number as text: optional sign, digits with an optional fraction, no exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_white_space(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), WHITE_SPACE, "")


def postal_prefix(c: Column | str, length: int = 3) -> Column:
    """Remove all white space and keep the first ``length`` characters; NULL stays NULL."""
    return F.substring(remove_white_space(c), 1, length)


def postal_code(c: Column | str) -> Column:
    """Full postal code: white space removed and letters upper-cased."""
    return F.upper(remove_white_space(c))


def normalize_label(c: Column | str) -> Column:
    """Collapse white-space runs to one space and trim; case is kept."""
    return F.trim(F.regexp_replace(_col(c), WHITE_SPACE, " "))


def trim_white_space(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), EDGE_WHITE_SPACE, "")


def numeric_text(c: Column | str) -> Column:
    """Parse text holding a trimmed decimal number to a double, else NULL.

    NULL, empty text, ``NaN``, ``n/a`` and the like become NULL instead of failing
    the job, and unlike ``try_cast`` no ``1d`` or ``nan`` slips through.
    """
    t = trim_white_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def text_is_decimal(c: Column | str) -> Column:
    return F.coalesce(trim_white_space(c).rlike(DECIMAL_TEXT), F.lit(False))

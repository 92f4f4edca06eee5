"""DuckDB SQL fragments that restate the column rules of ``urbancarbon.functions``.

The SQL statements built from them state, independently of Spark, what several
operators return; the test suite runs them in DuckDB over the same tables.
"""

from __future__ import annotations

# Unicode white space as an RE2 class: tab to carriage return, next line, and the
# separator categories (space, no-break space and the other Unicode spaces).
WS = r"[\t\n\x{0B}\f\r\x{85}\pZ]"


def no_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '{WS}+', '', 'g')"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def prefix(expr: str, n: int = 3) -> str:
    return f"substring({no_ws(expr)}, 1, {n})"


def label(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{WS}+', ' ', 'g'))"


def num(expr: str) -> str:
    t = trim_ws(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END)")


def floors_from_height(expr: str, divisor: float = 3.5) -> str:
    return f"coalesce(round_even({num(expr)} / {divisor}, 0), 0.0)"

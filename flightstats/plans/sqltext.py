"""Small text helpers for the reference SQL kept next to each query.

The SQL statements are independent statements of what a query returns, run by
DuckDB in the tests over the same Parquet tables.  DuckDB's ``round`` on a
double differs from Spark's in the last place; rounding the decimal text of the
value instead matches Spark's half-away-from-zero rounding.
"""

from __future__ import annotations


def rnd(expr: str, scale: int) -> str:
    """SQL text rounding ``expr`` half away from zero on its decimal form."""
    e = f"({expr})"
    return (
        f"CASE WHEN isnan({e}) OR isinf({e}) THEN {e} "
        f"ELSE round(CAST(CAST({e} AS VARCHAR) AS DECIMAL(38,18)), {scale})::DOUBLE END"
    )


def valid_date(y: str = "YEAR", m: str = "MONTH", d: str = "DAY_OF_MONTH") -> str:
    """SQL text of the date from its three parts, NULL when invalid."""
    return f"TRY(make_date({y}, {m}, {d}))"


COMPLETED = "(CANCELLED = 0 AND DIVERTED = 0)"
OPERATED = "(CANCELLED = 0)"

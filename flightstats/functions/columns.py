"""Scalar column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and is safe under ANSI mode: nothing
here raises on a NULL, an invalid date or a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightstats.schema import CAUSE_COLUMNS

# Month abbreviations used as chart labels, January to December.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero on the decimal form of the value (Spark's ``round``)."""
    return F.round(col_of(c), scale)


def rounded_percent(part: str | Column, whole: str | Column, scale: int = 4) -> Column:
    """``part / whole * 100`` rounded half away from zero; NULL when ``whole`` is 0 or NULL.

    The order divide, multiply, round is kept on purpose: doubles are sensitive to it.
    """
    return F.round(F.try_divide(col_of(part), col_of(whole)) * F.lit(100), scale)


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def is_cancelled() -> Column:
    return F.col("CANCELLED") == 1


def is_operated() -> Column:
    """``CANCELLED = 0``; diverted flights are operated.

    A NULL flag makes the predicate NULL, which filters and ``when`` treat as
    false; it is left as a plain comparison so Parquet scans can push it down.
    """
    return F.col("CANCELLED") == 0


def is_completed() -> Column:
    """``CANCELLED = 0 AND DIVERTED = 0``; a NULL flag fails (as in ``is_operated``)."""
    return (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)


def is_on_time() -> Column:
    """Arrived less than 15 minutes late."""
    return F.col("ARR_DELAY") < 15


def flight_date(year: str = "YEAR", month: str = "MONTH", day: str = "DAY_OF_MONTH") -> Column:
    """Calendar date from its three parts; NULL when any part is NULL or the date is invalid."""
    ts = F.try_make_timestamp_ntz(
        years=F.col(year), months=F.col(month), days=F.col(day),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    )
    return ts.cast("date")


def utc_midnight(date_col: Column) -> Column:
    """The instant at which ``date_col`` starts in UTC, independent of the session time zone."""
    return F.make_timestamp(
        F.year(date_col), F.month(date_col), F.dayofmonth(date_col),
        F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
    )


def file_month(source_file: str | Column = "source_file") -> Column:
    """The ``YYYYMM`` a delivery file belongs to: the first six characters of its name."""
    return F.substring(col_of(source_file), 1, 6)


def month_label(month: str | Column) -> Column:
    """Month number to ``Jan`` ... ``Dec``; NULL outside 1 to 12."""
    m = col_of(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when((m >= 1) & (m <= 12), F.element_at(names, m.cast("int")))


def clock_minutes(hhmm: str | Column) -> Column:
    """Clock value ``hhmm`` in minutes after midnight: ``hhmm div 100 * 60 + hhmm mod 100``.

    ``div`` truncates toward zero and ``mod`` keeps the sign of ``hhmm``, as in SQL.
    """
    t = col_of(hhmm)
    hours = F.when(t >= 0, F.floor(t / 100)).otherwise(F.ceil(t / 100))
    return hours * 60 + (t - hours * 100)


def filled_cause(cause: str) -> Column:
    """A cause column with NULL read as 0.0 (NaN kept, unlike ``fillna``)."""
    return F.coalesce(F.col(cause), F.lit(0.0))


def cause_mean_name(cause: str) -> str:
    return f"{cause.lower()}_mean"


def cause_sum() -> Column:
    return sum((F.col(c) for c in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))


def trim_code(c: str | Column) -> Column:
    """Carrier code with spaces, tabs and no-break spaces trimmed, upper-cased."""
    return F.upper(F.regexp_replace(col_of(c), r"^[ \t\u00A0]+|[ \t\u00A0]+$", ""))


def null_safe_key_equal(left_cols: list[Column], right_cols: list[Column]) -> Column:
    """Join condition where NULL matches NULL on every key part."""
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        part = lc.eqNullSafe(rc)
        cond = part if cond is None else cond & part
    return cond

"""Row-level preparation steps: projection, flight-population filters, cause filling.

Each function is a lazy ``DataFrame -> DataFrame`` step meant for ``df.transform``.
Filters are plain predicates on scan columns, so Catalyst pushes them into the
Parquet (or CSV) scan and prunes every column the query does not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.functions import filled_cause, is_completed, is_operated
from flightstats.schema import ANALYSIS_COLUMNS, CAUSE_COLUMNS

DEFAULT_CARRIERS: tuple[str, ...] = ("AA", "DL")


def analysis_columns(df: DataFrame) -> DataFrame:
    """Keep the working columns the headline reports read."""
    return df.select(*ANALYSIS_COLUMNS)


def for_carriers(df: DataFrame, carriers: Iterable[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Rows whose carrier code is exactly one of ``carriers`` (case and spaces count)."""
    return df.filter(F.col("OP_UNIQUE_CARRIER").isin(*list(carriers)))


def operated_flights(df: DataFrame) -> DataFrame:
    """Rows with ``CANCELLED = 0``; diverted flights stay, a NULL flag drops the row."""
    return df.filter(is_operated())


def completed_flights(df: DataFrame) -> DataFrame:
    """Rows with ``CANCELLED = 0 AND DIVERTED = 0``; a NULL flag drops the row."""
    return df.filter(is_completed())


def fill_causes(df: DataFrame) -> DataFrame:
    """NULL read as 0.0 in the five cause columns only (NaN is left alone)."""
    return df.withColumns({c: filled_cause(c) for c in CAUSE_COLUMNS})


def with_min_flights(df: DataFrame, min_flights: int = 500, count_col: str = "num_flights") -> DataFrame:
    """Keep aggregated groups with at least ``min_flights`` rows (inclusive)."""
    return df.filter(F.col(count_col) >= F.lit(min_flights))


def report_columns(df: DataFrame, names: Sequence[tuple[str, str]]) -> DataFrame:
    """Select and rename output columns in order: ``[(source, target), ...]``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in names])

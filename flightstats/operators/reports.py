"""The monthly departure-delay and cancellation report and its variants.

Every variant is one grouped aggregate over the flight rows (conditional
aggregates instead of a self-join), so it reads the table once and shuffles
one row per group per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.functions import count_where, is_cancelled, is_operated, rounded_percent
from flightstats.operators.metrics import departure_report
from flightstats.operators.prepare import DEFAULT_CARRIERS, for_carriers, report_columns
from flightstats.operators.ranking import sort_report

MONTHLY_COLUMNS = [
    ("MONTH", "month"),
    ("OP_UNIQUE_CARRIER", "airline"),
    ("dep_delay_mean", "dep_delay_mean"),
    ("dep_delay_min", "dep_delay_min"),
    ("dep_delay_max", "dep_delay_max"),
    ("cancellation_rate", "cancellation_rate"),
]


def monthly_report(df: DataFrame, carriers: Iterable[str] = DEFAULT_CARRIERS, ordered: bool = True) -> DataFrame:
    """Per (month, airline) for the listed carriers: departure-delay stats and cancellation rate.

    Years merge (both Januaries form one group).  Delay statistics cover rows
    with ``CANCELLED = 0`` (diverted flights included); the rate divides the sum
    of ``CANCELLED`` by all the group's rows.  A group with no operated row, or
    with a NULL month, is absent.  Rows come ordered by month, then airline,
    unless ``ordered`` is false (a writer that sorts its single output file
    itself saves the global sort).
    """
    grouped = departure_report(for_carriers(df, carriers), ("MONTH", "OP_UNIQUE_CARRIER"))
    report = report_columns(grouped, MONTHLY_COLUMNS)
    return sort_report(report, ("month", "airline")) if ordered else report


def monthly_report_all_carriers(df: DataFrame) -> DataFrame:
    """The monthly report for every carrier code as written, not only a chosen list."""
    grouped = departure_report(df, ("MONTH", "OP_UNIQUE_CARRIER"))
    return report_columns(grouped, MONTHLY_COLUMNS)


def monthly_report_by_year(df: DataFrame) -> DataFrame:
    """Per (year, month, carrier): every group, fully cancelled ones included (rate 100.0)."""
    operated_delay = F.when(is_operated(), F.col("DEP_DELAY"))
    return (
        df.filter(
            F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull()
        )
        .groupBy("YEAR", "MONTH", "OP_UNIQUE_CARRIER")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_where(is_cancelled()).alias("cancelled"),
            F.round(F.avg(operated_delay), 2).alias("dep_delay_mean"),
            F.min(operated_delay).alias("dep_delay_min"),
            F.max(operated_delay).alias("dep_delay_max"),
        )
        .select(
            F.col("YEAR").alias("year"),
            F.col("MONTH").alias("month"),
            F.col("OP_UNIQUE_CARRIER").alias("airline"),
            "flights",
            "cancelled",
            "dep_delay_mean",
            "dep_delay_min",
            "dep_delay_max",
            rounded_percent("cancelled", "flights", 4).alias("cancellation_rate"),
        )
    )


def cancellation_rates(df: DataFrame) -> DataFrame:
    """Cancellation rate per (year, month, carrier) over all rows, fully cancelled groups included."""
    return (
        df.filter(
            F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull()
        )
        .groupBy("YEAR", "MONTH", "OP_UNIQUE_CARRIER")
        .agg(F.count(F.lit(1)).alias("flights"), count_where(is_cancelled()).alias("cancelled"))
        .select(
            F.col("YEAR").alias("year"),
            F.col("MONTH").alias("month"),
            F.col("OP_UNIQUE_CARRIER").alias("carrier"),
            "flights",
            "cancelled",
            rounded_percent("cancelled", "flights", 4).alias("cancellation_rate"),
        )
    )


def monthly_report_rollup(df: DataFrame, carriers: Iterable[str] = DEFAULT_CARRIERS) -> DataFrame:
    """The monthly report with a subtotal per month across the carriers and a grand total.

    The flight rows are aggregated once to (month, carrier) partial sums, counts
    and extremes; the month and total levels are rolled up from that small table,
    so the rollup adds no pass over the flights and no row expansion.
    """
    operated_delay = F.when(is_operated(), F.col("DEP_DELAY"))
    base = (
        for_carriers(df, carriers)
        .filter(F.col("MONTH").isNotNull())
        .groupBy("MONTH", "OP_UNIQUE_CARRIER")
        .agg(
            F.sum(operated_delay).alias("delay_sum"),
            F.count(operated_delay).alias("delay_n"),
            F.min(operated_delay).alias("delay_min"),
            F.max(operated_delay).alias("delay_max"),
            F.sum("CANCELLED").alias("cancelled_sum"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    levels = base.rollup("MONTH", "OP_UNIQUE_CARRIER").agg(
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_n").alias("delay_n"),
        F.min("delay_min").alias("dep_delay_min"),
        F.max("delay_max").alias("dep_delay_max"),
        F.sum("cancelled_sum").alias("cancelled_sum"),
        F.sum("rows").alias("rows"),
        F.grouping_id().alias("gid"),
    )
    level_name = F.when(F.col("gid") == 0, "carrier").when(F.col("gid") == 1, "month").otherwise("total")
    return levels.select(
        level_name.alias("grouping_level"),
        F.col("MONTH").alias("month"),
        F.col("OP_UNIQUE_CARRIER").alias("airline"),
        F.round(F.try_divide("delay_sum", "delay_n"), 2).alias("dep_delay_mean"),
        "dep_delay_min",
        "dep_delay_max",
        rounded_percent("cancelled_sum", "rows", 4).alias("cancellation_rate"),
    )

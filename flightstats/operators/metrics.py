"""Grouped measures of departure, cancellation and arrival punctuality.

All aggregates are built-in Spark aggregate functions, so every groupBy plans
as a partial (map-side) aggregate, one hash shuffle of at most one row per
group per task, and a final aggregate.  A hot carrier or airport therefore
costs no more shuffle than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightstats.functions import (
    cause_mean_name,
    count_where,
    filled_cause,
    is_operated,
    round_half_up,
    rounded_percent,
)
from flightstats.schema import CAUSE_COLUMNS

MONTH_CARRIER = ("MONTH", "OP_UNIQUE_CARRIER")


def flight_count(df: DataFrame) -> DataFrame:
    """One row, ``num_flights``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("num_flights"))


def departure_stats(df: DataFrame, keys: Sequence[str] = MONTH_CARRIER) -> DataFrame:
    """Mean (2 decimals), min and max ``DEP_DELAY`` by ``keys``; apply to operated rows."""
    return df.groupBy(*keys).agg(
        round_half_up(F.avg("DEP_DELAY"), 2).alias("dep_delay_mean"),
        F.min("DEP_DELAY").alias("dep_delay_min"),
        F.max("DEP_DELAY").alias("dep_delay_max"),
    )


def cancellation_rate(df: DataFrame, keys: Sequence[str] = MONTH_CARRIER) -> DataFrame:
    """Cancelled flights as a percentage of all rows (4 decimals) by ``keys``."""
    return df.groupBy(*keys).agg(
        rounded_percent(F.sum("CANCELLED"), F.count(F.lit(1)), 4).alias("cancellation_rate")
    )


def join_metrics(left: DataFrame, right: DataFrame, keys: Sequence[str] = MONTH_CARRIER) -> DataFrame:
    """One-to-one inner equi-join of two per-group metric tables; keys appear once."""
    return left.join(right, list(keys), "inner")


def departure_measures() -> list[Column]:
    """Departure statistics over operated rows and the rate over all rows, as one aggregate.

    The conditional aggregates let one scan and one shuffle produce what otherwise
    takes two aggregates and a join.  ``operated_rows`` tells whether the group has
    any ``CANCELLED = 0`` row, which the joined form requires.
    """
    operated_delay = F.when(is_operated(), F.col("DEP_DELAY"))
    return [
        round_half_up(F.avg(operated_delay), 2).alias("dep_delay_mean"),
        F.min(operated_delay).alias("dep_delay_min"),
        F.max(operated_delay).alias("dep_delay_max"),
        rounded_percent(F.sum("CANCELLED"), F.count(F.lit(1)), 4).alias("cancellation_rate"),
        count_where(is_operated()).alias("operated_rows"),
    ]


def departure_report(df: DataFrame, keys: Sequence[str] = MONTH_CARRIER) -> DataFrame:
    """Departure statistics and cancellation rate per group in one pass.

    Equal to ``join_metrics(departure_stats(operated), cancellation_rate(all))``:
    groups without an operated row, and groups with a NULL key part, are dropped
    as the inner join drops them.
    """
    keep = F.col("operated_rows") > 0
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return df.groupBy(*keys).agg(*departure_measures()).filter(keep).drop("operated_rows")


def arrival_measures() -> list[Column]:
    """Completed-flight count, mean arrival delay and the five zero-filled cause means."""
    return [
        F.count(F.lit(1)).alias("num_flights"),
        round_half_up(F.avg("ARR_DELAY"), 2).alias("arrdelay_mean"),
    ] + [round_half_up(F.avg(filled_cause(c)), 2).alias(cause_mean_name(c)) for c in CAUSE_COLUMNS]


def arrival_stats(df: DataFrame, keys: Sequence[str] = ("OP_UNIQUE_CARRIER",)) -> DataFrame:
    """Row count and mean ``ARR_DELAY`` (2 decimals) by ``keys``; apply to completed rows."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_flights"),
        round_half_up(F.avg("ARR_DELAY"), 2).alias("arrdelay_mean"),
    )


def cause_means(df: DataFrame, keys: Sequence[str] = ("OP_UNIQUE_CARRIER",)) -> DataFrame:
    """Mean of each cause with NULL read as 0 (2 decimals) by ``keys``; apply to completed rows."""
    return df.groupBy(*keys).agg(
        *[round_half_up(F.avg(filled_cause(c)), 2).alias(cause_mean_name(c)) for c in CAUSE_COLUMNS]
    )

"""Approximate aggregates with stated error bounds.

* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary kept
  per group and merged across tasks): with ``accuracy = A`` the rank error is
  at most ``n / A``, and the memory per group is bounded by ``A``, not by ``n``.
* Distinct counts use ``approx_count_distinct`` (HyperLogLog++): relative
  standard deviation ``rsd``, fixed-size registers per group.
* Heavy routes need counts per airport pair.  The pair domain is bounded by
  the square of the number of airports, so exact combining counts cost no
  more than a sketch; the result has zero counting error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightstats.functions import is_completed

QUANTILE_ACCURACY = 10000


def approx_delay_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per carrier: completed flights and approximate 50th, 90th and 99th arrival-delay percentiles.

    Each returned value is one of the group's delays whose rank is within
    ``n / accuracy`` of ``p * n``.
    """
    q = F.percentile_approx("ARR_DELAY", [0.5, 0.9, 0.99], accuracy)
    return (
        df.filter(is_completed() & F.col("ARR_DELAY").isNotNull())
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"))
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("carrier", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_routes(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier: approximate number of distinct ordered (origin, destination) pairs flown."""
    pair = F.struct("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID")
    return (
        df.filter(
            F.col("OP_UNIQUE_CARRIER").isNotNull()
            & F.col("ORIGIN_AIRPORT_ID").isNotNull()
            & F.col("DEST_AIRPORT_ID").isNotNull()
        )
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"))
        .agg(F.approx_count_distinct(pair, rsd).alias("routes"))
    )


def approx_heavy_routes(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Ordered airport pairs carrying at least ``share`` of all completed flights, with their counts.

    The total comes from the pair counts, so the flights are read once; pairs are
    kept when ``count >= share * total`` exactly.
    """
    flights = df.filter(
        is_completed() & F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("DEST_AIRPORT_ID").isNotNull()
    )
    pairs = flights.groupBy(
        F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"), F.col("DEST_AIRPORT_ID").alias("dest_airport_id")
    ).agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return pairs.withColumn("total", total).filter(F.col("flights") >= share * F.col("total")).drop("total")

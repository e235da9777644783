"""Versions of a flight across deliveries: the latest version per natural key, and
what changed between the first and the latest delivery.

A flight's natural key is (YEAR, MONTH, DAY_OF_MONTH, OP_UNIQUE_CARRIER,
OP_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID), NULL matching NULL and text compared as
written.  Exact copies are collapsed first by a combining ``distinct`` (each
task sends one row per distinct row), so a row delivered many times never
lands whole in one task; the distinct rows are then partitioned by the key
once, and the per-key aggregation after the window reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightstats.functions import count_where
from flightstats.schema import NATURAL_KEY, STORED_COLUMNS


def by_day(df: DataFrame) -> DataFrame:
    """Rows dealt by flight date, before wide tables are compared whole.

    The date is part of the natural key and of the row, so collapsing copies and comparing versions then move
    no rows again.  A task holds some days' flights and drops their copies as it reads them.
    """
    return df.repartition("YEAR", "MONTH", "DAY_OF_MONTH")


def latest_flight_versions(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Keep, per natural key, the rows with the greatest ``landed_at``; exact repeats collapse.

    Columns named in ``extra`` are passed on with the stored ones.
    """
    newest = F.max("landed_at").over(Window.partitionBy(*NATURAL_KEY))
    return (
        df.select(*STORED_COLUMNS, *extra)
        .distinct()
        .withColumn("_newest", newest)
        .filter(F.col("landed_at") == F.col("_newest"))
        .drop("_newest")
    )


def revision_changes(df: DataFrame) -> DataFrame:
    """Flights delivered at two or more times: first and latest arrival delay and cancellation.

    Only keys without NULL parts, and only keys with exactly one distinct row at
    the earliest and at the latest landing time, are reported.  Keys with two
    landing times are found from the key and ``landed_at`` alone; only their
    rows are then compared in full.
    """
    known = df.dropna(subset=NATURAL_KEY)
    times = known.groupBy(*NATURAL_KEY).agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"))
    keyed = known.select(*STORED_COLUMNS).join(times.filter("lo < hi").select(*NATURAL_KEY), NATURAL_KEY, "left_semi")
    w = Window.partitionBy(*NATURAL_KEY)
    rows = (
        keyed.distinct()
        .withColumn("_first", F.min("landed_at").over(w))
        .withColumn("_last", F.max("landed_at").over(w))
    )
    at_first = F.col("landed_at") == F.col("_first")
    at_last = F.col("landed_at") == F.col("_last")
    per_key = rows.groupBy(*NATURAL_KEY).agg(
        F.first("_first").alias("first_landed_at"),
        F.first("_last").alias("last_landed_at"),
        count_where(at_first).alias("n_first"),
        count_where(at_last).alias("n_last"),
        F.max(F.when(at_first, F.col("ARR_DELAY"))).alias("arr_delay_first"),
        F.max(F.when(at_last, F.col("ARR_DELAY"))).alias("arr_delay_last"),
        F.max(F.when(at_first, F.col("CANCELLED"))).alias("cancelled_first"),
        F.max(F.when(at_last, F.col("CANCELLED"))).alias("cancelled_last"),
    )
    return per_key.filter(
        (F.col("first_landed_at") < F.col("last_landed_at")) & (F.col("n_first") == 1) & (F.col("n_last") == 1)
    ).select(
        F.col("YEAR").alias("year"),
        F.col("MONTH").alias("month"),
        F.col("DAY_OF_MONTH").alias("day_of_month"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("OP_CARRIER_FL_NUM").alias("fl_num"),
        F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
        "first_landed_at",
        "last_landed_at",
        "arr_delay_first",
        "arr_delay_last",
        "cancelled_first",
        "cancelled_last",
    )

"""Day- and month-ordered measures: dense daily counts, running totals, rolling windows,
month-over-month change, streaks, per-carrier top-k and exact percentiles.

Every window here runs over a pre-aggregated table -- one row per (carrier,
day), (carrier, month) or (carrier, distinct delay value) -- never over flight
rows.  A carrier holding a third of all flights therefore puts at most its
number of calendar days (or distinct delay values) into one window partition,
and the flight rows themselves only go through map-side-combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightstats.functions import count_where, flight_date, is_cancelled, is_completed, is_on_time, rounded_percent


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("flight_date", flight_date()).filter(F.col("flight_date").isNotNull())


def _completed_dated(df: DataFrame) -> DataFrame:
    return _dated(
        df.filter(is_completed() & F.col("ARR_DELAY").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull())
    )


def daily_counts(df: DataFrame) -> DataFrame:
    """Rows and cancellations per (carrier, flight_date) over rows with a carrier and a valid date."""
    return (
        _dated(df.filter(F.col("OP_UNIQUE_CARRIER").isNotNull()))
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), "flight_date")
        .agg(F.count(F.lit(1)).alias("flights"), count_where(is_cancelled()).alias("cancelled"))
    )


def daily_flight_counts(df: DataFrame) -> DataFrame:
    """Flights and cancellations per carrier for every day of the data's span, 0 on empty days.

    The flights are read once: each carrier's daily counts become one map (as
    long as the calendar), the span is taken over these few rows, and every
    carrier expands its own map over the span.
    """
    day = F.struct("flight_date", F.struct("flights", "cancelled"))
    carriers = daily_counts(df).groupBy("carrier").agg(
        F.map_from_entries(F.collect_list(day)).alias("days"), F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi")
    )
    everyone = Window.partitionBy()
    span = F.sequence(F.min("lo").over(everyone), F.max("hi").over(everyone), F.expr("INTERVAL 1 DAY"))
    grid = carriers.withColumn("span", span).select("carrier", "days", F.explode("span").alias("flight_date"))
    found = F.try_element_at("days", F.col("flight_date"))
    return grid.select(
        "carrier", "flight_date", *[F.coalesce(found[c], F.lit(0)).cast("bigint").alias(c) for c in ("flights", "cancelled")]
    )


def cumulative_cancellations(df: DataFrame) -> DataFrame:
    """Per carrier and day: flights, cancellations and the running cancellations since 1 January."""
    w = (
        Window.partitionBy("carrier", F.year("flight_date"))
        .orderBy("flight_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_counts(df).withColumn("cancelled_ytd", F.sum("cancelled").over(w).cast("bigint"))


def rolling_on_time_7d(df: DataFrame, days: int = 7) -> DataFrame:
    """Per carrier and day with completed flights: on-time share over the trailing ``days`` days.

    The window ranges over calendar-day numbers, so days without flights still
    occupy their place in the span.
    """
    per_day = (
        _completed_dated(df)
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), "flight_date")
        .agg(F.count(F.lit(1)).alias("flights"), count_where(is_on_time()).alias("on_time"))
        .withColumn("day_no", F.unix_date("flight_date"))
    )
    w = Window.partitionBy("carrier").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return per_day.select(
        "carrier",
        "flight_date",
        F.sum("flights").over(w).cast("bigint").alias("flights_7d"),
        rounded_percent(F.sum("on_time").over(w), F.sum("flights").over(w), 2).alias("on_time_pct_7d"),
    )


def month_over_month_delay(df: DataFrame) -> DataFrame:
    """Per carrier and month: mean arrival delay and its change from the previous calendar month."""
    per_month = (
        _completed_dated(df)
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), F.col("YEAR").alias("year"), F.col("MONTH").alias("month"))
        .agg(F.round(F.avg("ARR_DELAY"), 2).alias("arr_delay_mean"))
        .withColumn("month_no", F.col("year") * 12 + F.col("month") - 1)
    )
    prev_w = Window.partitionBy("carrier").orderBy("month_no").rangeBetween(-1, -1)
    prev = F.first("arr_delay_mean").over(prev_w)
    return per_month.select(
        "carrier",
        "year",
        "month",
        "arr_delay_mean",
        prev.alias("prev_arr_delay_mean"),
        F.round(F.col("arr_delay_mean") - prev, 2).alias("change"),
    )


def delay_streaks(df: DataFrame) -> DataFrame:
    """Per carrier, the longest run of consecutive bad days and where it starts.

    A day is bad when fewer than half its completed flights are on time.  Runs
    are found as gaps-and-islands: consecutive bad days share the value
    ``day number - position among bad days``.  Other days form runs of length
    0, which keeps carriers without a bad day.
    """
    per_day = (
        _completed_dated(df)
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), "flight_date")
        .agg(F.count(F.lit(1)).alias("flights"), count_where(is_on_time()).alias("on_time"))
    )
    bad = F.col("on_time") * 2 < F.col("flights")
    by_kind = Window.partitionBy("carrier", "bad").orderBy("flight_date")
    runs = (
        per_day.withColumn("bad", bad)
        .withColumn("island", F.unix_date("flight_date") - F.row_number().over(by_kind))
        .groupBy("carrier", "bad", "island")
        .agg(count_where(F.col("bad")).alias("days"), F.min(F.when(F.col("bad"), F.col("flight_date"))).alias("start"))
    )
    # Longest run first, the earliest start among equally long runs.
    best = runs.groupBy("carrier").agg(
        F.max_by(F.struct("days", "start"), F.struct(F.col("days"), F.negative(F.unix_date("start")))).alias("b")
    )
    return best.select(
        "carrier",
        F.coalesce(F.col("b.days"), F.lit(0)).cast("int").alias("longest_days"),
        F.col("b.start").alias("streak_start"),
    )


def worst_delays_top5(df: DataFrame, k: int = 5) -> DataFrame:
    """Per carrier, the completed flights ranked in the top ``k`` arrival delays, ties kept.

    ``delay_rank`` is 1 plus the number of the carrier's flights with a strictly
    greater delay.  The ranks are computed on (carrier, delay value) counts;
    only the few kept (carrier, delay) pairs are joined back to the flights.
    """
    flights = _completed_dated(df)
    values = flights.groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), F.col("ARR_DELAY").alias("delay")).agg(
        F.count(F.lit(1)).alias("n")
    )
    greater = F.coalesce(
        F.sum("n").over(
            Window.partitionBy("carrier").orderBy(F.col("delay").desc()).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    # At most k distinct delay values per carrier survive, so the kept table is
    # bounded by k times the number of carriers and is broadcast to the flights.
    kept = F.broadcast(values.withColumn("delay_rank", (greater + 1).cast("int")).filter(F.col("delay_rank") <= k))
    joined = flights.join(
        kept,
        (flights["OP_UNIQUE_CARRIER"] == kept["carrier"]) & (flights["ARR_DELAY"] == kept["delay"]),
        "inner",
    )
    return joined.select(
        "carrier",
        "delay_rank",
        "flight_date",
        F.col("OP_CARRIER_FL_NUM").alias("fl_num"),
        F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
        F.col("DEST_AIRPORT_ID").alias("dest_airport_id"),
        F.col("ARR_DELAY").alias("arr_delay"),
        "source_file",
    )


PERCENTILES: tuple[tuple[str, int], ...] = (("p50", 50), ("p90", 90), ("p99", 99))


def delay_percentiles(df: DataFrame, percentiles: tuple[tuple[str, int], ...] = PERCENTILES) -> DataFrame:
    """Exact arrival-delay percentiles of completed flights per carrier.

    The ``p``-th percentile is the smallest value ``v`` with at least ``p%`` of the
    group's values ``<= v``.  Flights are reduced to (carrier, value) counts by a
    combining aggregate; a running count over the sorted distinct values then
    finds each percentile with exact integer comparisons.
    """
    values = (
        df.filter(is_completed() & F.col("ARR_DELAY").isNotNull())
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), F.col("ARR_DELAY").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    by_value = Window.partitionBy("carrier").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("carrier")
    ranked = values.withColumn("cum", F.sum("c").over(by_value)).withColumn("n", F.sum("c").over(whole))
    return ranked.groupBy("carrier").agg(
        F.first("n").alias("flights"),
        *[F.min(F.when(F.col("cum") * 100 >= F.col("n") * pct, F.col("v"))).alias(name) for name, pct in percentiles],
    )

"""Punctuality broken down by airport, route, market, state, hour, weekday and reason.

Each breakdown is a grouped aggregate over the flight rows; lookups (airport
names, cancellation reasons) are joined to the aggregated result, never to the
flight rows, so the join input is bounded by the number of groups.  Shares of a
parent total are computed on the aggregated table with a window over the
parent key, which holds at most the parent's child groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightstats.functions import (
    count_where,
    flight_date,
    is_cancelled,
    is_completed,
    is_on_time,
    is_operated,
    rounded_percent,
)
from flightstats.schema import CAUSE_COLUMNS


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def route_delay_stats(df: DataFrame) -> DataFrame:
    """Per ordered airport pair: completed flights, mean arrival delay, share 15+ minutes late."""
    return (
        df.filter(is_completed() & _not_null("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"))
        .groupBy("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.round(F.avg("ARR_DELAY"), 2).alias("arr_delay_mean"),
            count_where(F.col("ARR_DELAY") >= 15).alias("late"),
            F.count("ARR_DELAY").alias("with_delay"),
        )
        .select(
            F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
            F.col("DEST_AIRPORT_ID").alias("dest_airport_id"),
            "flights",
            "arr_delay_mean",
            rounded_percent("late", "with_delay", 2).alias("late_pct"),
        )
    )


def _departure_measures():
    operated_delay = F.when(is_operated(), F.col("DEP_DELAY"))
    return [
        F.count(F.lit(1)).alias("departures"),
        count_where(is_cancelled()).alias("cancelled"),
        F.sum(operated_delay).alias("delay_sum"),
        F.count(operated_delay).alias("delay_n"),
    ]


def airport_departure_stats(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin airport with its code and name: departures, cancellation rate, mean departure delay."""
    stats = (
        df.filter(F.col("ORIGIN_AIRPORT_ID").isNotNull())
        .groupBy("ORIGIN_AIRPORT_ID")
        .agg(*_departure_measures())
    )
    names = airports.select("airport_id", "airport_code", "airport_name")
    return stats.join(names, stats["ORIGIN_AIRPORT_ID"] == names["airport_id"], "left").select(
        F.col("ORIGIN_AIRPORT_ID").alias("airport_id"),
        "airport_code",
        "airport_name",
        "departures",
        rounded_percent("cancelled", "departures", 4).alias("cancellation_rate"),
        F.round(F.try_divide("delay_sum", "delay_n"), 2).alias("dep_delay_mean"),
    )


def city_market_delays(df: DataFrame) -> DataFrame:
    """Per origin city market: distinct airports, departures, cancellation rate, mean departure delay.

    Aggregating first by (market, airport) and then by market counts distinct
    airports without Spark's expand-based distinct aggregation.
    """
    per_airport = (
        df.filter(F.col("ORIGIN_CITY_MARKET_ID").isNotNull())
        .groupBy("ORIGIN_CITY_MARKET_ID", "ORIGIN_AIRPORT_ID")
        .agg(*_departure_measures())
    )
    return (
        per_airport.groupBy("ORIGIN_CITY_MARKET_ID")
        .agg(
            F.count("ORIGIN_AIRPORT_ID").alias("airports"),
            F.sum("departures").alias("departures"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("delay_sum").alias("delay_sum"),
            F.sum("delay_n").alias("delay_n"),
        )
        .select(
            F.col("ORIGIN_CITY_MARKET_ID").alias("city_market_id"),
            "airports",
            "departures",
            rounded_percent("cancelled", "departures", 4).alias("cancellation_rate"),
            F.round(F.try_divide("delay_sum", "delay_n"), 2).alias("dep_delay_mean"),
        )
    )


def hourly_delay_profile(df: DataFrame) -> DataFrame:
    """By scheduled departure hour (2400 read as hour 0): flights, cancellation rate, mean delay."""
    hour = F.expr("CRS_DEP_TIME div 100")
    hour = F.when(hour == 24, F.lit(0)).otherwise(hour).cast("int")
    operated_delay = F.when(is_operated(), F.col("DEP_DELAY"))
    return (
        df.withColumn("dep_hour", hour)
        .filter(F.col("dep_hour").between(0, 23))
        .groupBy("dep_hour")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_where(is_cancelled()).alias("cancelled"),
            F.round(F.avg(operated_delay), 2).alias("dep_delay_mean"),
        )
        .select(
            "dep_hour",
            "flights",
            rounded_percent("cancelled", "flights", 4).alias("cancellation_rate"),
            "dep_delay_mean",
        )
    )


def weekday_delay_profile(df: DataFrame) -> DataFrame:
    """Per carrier and weekday (1 Monday to 7 Sunday): completed flights and mean arrival delay."""
    d = flight_date()
    return (
        df.filter(is_completed() & F.col("OP_UNIQUE_CARRIER").isNotNull())
        .withColumn("fd", d)
        .filter(F.col("fd").isNotNull())
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), (F.weekday("fd") + 1).cast("int").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("flights"), F.round(F.avg("ARR_DELAY"), 2).alias("arr_delay_mean"))
    )


def delay_histogram(df: DataFrame, bin_minutes: int = 15) -> DataFrame:
    """Completed flights per carrier and arrival-delay bin (bins start at multiples of ``bin_minutes``)."""
    bin_start = (F.floor(F.col("ARR_DELAY") / bin_minutes) * bin_minutes).cast("int")
    return (
        df.filter(is_completed() & _not_null("ARR_DELAY", "OP_UNIQUE_CARRIER"))
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def cancellations_by_reason(df: DataFrame, reasons: DataFrame) -> DataFrame:
    """Cancelled flights per (year, month, code) with the reason text and share of the month."""
    counts = (
        df.filter(is_cancelled() & _not_null("YEAR", "MONTH"))
        .groupBy("YEAR", "MONTH", "CANCELLATION_CODE")
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )
    month_total = F.sum("cancelled").over(Window.partitionBy("YEAR", "MONTH"))
    shares = counts.withColumn("share_pct", rounded_percent("cancelled", month_total, 2))
    r = reasons.select("cancellation_code", "reason")
    return shares.join(r, shares["CANCELLATION_CODE"] == r["cancellation_code"], "left").select(
        F.col("YEAR").alias("year"),
        F.col("MONTH").alias("month"),
        shares["CANCELLATION_CODE"].alias("cancellation_code"),
        "reason",
        "cancelled",
        "share_pct",
    )


def diversion_rate(df: DataFrame) -> DataFrame:
    """Per carrier: operated flights, diverted flights and their rate (4 decimals)."""
    return (
        df.filter(is_operated())
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"))
        .agg(F.count(F.lit(1)).alias("operated"), count_where(F.col("DIVERTED") == 1).alias("diverted"))
        .withColumn("diversion_rate", rounded_percent("diverted", "operated", 4))
    )


CAUSE_SHARE_NAMES = ["carrier_pct", "weather_pct", "nas_pct", "security_pct", "late_aircraft_pct"]


def cause_share(df: DataFrame) -> DataFrame:
    """Per carrier, over late completed flights: each cause's share of all cause minutes."""
    totals = (
        df.filter(is_completed() & (F.col("ARR_DELAY") >= 15))
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"))
        .agg(
            F.count(F.lit(1)).alias("late_flights"),
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"t_{c}") for c in CAUSE_COLUMNS],
        )
    )
    all_minutes = sum((F.col(f"t_{c}") for c in CAUSE_COLUMNS[1:]), F.col(f"t_{CAUSE_COLUMNS[0]}"))
    denom = F.when(all_minutes != 0, all_minutes)
    return totals.select(
        "carrier",
        "late_flights",
        *[rounded_percent(f"t_{c}", denom, 2).alias(n) for c, n in zip(CAUSE_COLUMNS, CAUSE_SHARE_NAMES)],
    )


def state_flows(df: DataFrame) -> DataFrame:
    """Flights and mean distance (1 decimal) per ordered (origin state, destination state)."""
    return (
        df.filter(_not_null("ORIGIN_STATE_ABR", "DEST_STATE_ABR"))
        .groupBy(F.col("ORIGIN_STATE_ABR").alias("origin_state"), F.col("DEST_STATE_ABR").alias("dest_state"))
        .agg(F.count(F.lit(1)).alias("flights"), F.round(F.avg("DISTANCE"), 1).alias("distance_mean"))
    )


def disruption_days(df: DataFrame, min_departures: int = 20, min_cancelled_fraction: int = 5) -> DataFrame:
    """Days on which an origin state cancelled at least 1/``min_cancelled_fraction`` of 20+ departures."""
    return (
        df.withColumn("flight_date", flight_date())
        .filter(F.col("flight_date").isNotNull() & F.col("ORIGIN_STATE_ABR").isNotNull())
        .groupBy("flight_date", F.col("ORIGIN_STATE_ABR").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("departures"),
            count_where(is_cancelled()).alias("cancelled"),
            count_where(is_cancelled() & (F.col("CANCELLATION_CODE") == "B")).alias("weather"),
        )
        .filter(
            (F.col("departures") >= min_departures)
            & (F.col("cancelled") * min_cancelled_fraction >= F.col("departures"))
        )
        .withColumn("cancellation_rate", rounded_percent("cancelled", "departures", 2))
    )


def on_time_rate(df: DataFrame) -> DataFrame:
    """Per (year, month, carrier): completed flights, those under 15 minutes late, and their share."""
    return (
        df.filter(is_completed() & _not_null("YEAR", "MONTH", "OP_UNIQUE_CARRIER", "ARR_DELAY"))
        .groupBy(
            F.col("YEAR").alias("year"), F.col("MONTH").alias("month"), F.col("OP_UNIQUE_CARRIER").alias("carrier")
        )
        .agg(F.count(F.lit(1)).alias("completed"), count_where(is_on_time()).alias("on_time"))
        .withColumn("on_time_rate", rounded_percent("on_time", "completed", 2))
    )


def airport_market_share(df: DataFrame) -> DataFrame:
    """Each carrier's share of departures at each origin airport."""
    counts = (
        df.filter(_not_null("ORIGIN_AIRPORT_ID", "OP_UNIQUE_CARRIER"))
        .groupBy(F.col("ORIGIN_AIRPORT_ID").alias("airport_id"), F.col("OP_UNIQUE_CARRIER").alias("carrier"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    airport_total = F.sum("departures").over(Window.partitionBy("airport_id"))
    return counts.withColumn("share_pct", rounded_percent("departures", airport_total, 2))


def route_distance_conflicts(df: DataFrame) -> DataFrame:
    """Ordered airport pairs whose rows report two or more distinct distances."""
    per_distance = (
        df.filter(_not_null("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "DISTANCE"))
        .groupBy("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "DISTANCE")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_distance.groupBy(
            F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"), F.col("DEST_AIRPORT_ID").alias("dest_airport_id")
        )
        .agg(
            F.count(F.lit(1)).alias("distances"),
            F.min("DISTANCE").alias("min_distance"),
            F.max("DISTANCE").alias("max_distance"),
            F.sum("n").alias("flights"),
        )
        .filter(F.col("distances") >= 2)
    )


def flight_number_reliability(df: DataFrame, min_flights: int = 30) -> DataFrame:
    """On-time share and worst arrival delay of each carrier flight number with enough completed flights."""
    return (
        df.filter(
            is_completed()
            & _not_null("ARR_DELAY", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM")
            & flight_date().isNotNull()
        )
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), F.col("OP_CARRIER_FL_NUM").alias("fl_num"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_where(is_on_time()).alias("on_time"),
            F.max("ARR_DELAY").alias("arr_delay_max"),
        )
        .filter(F.col("flights") >= min_flights)
        .select("carrier", "fl_num", "flights", rounded_percent("on_time", "flights", 2).alias("on_time_pct"), "arr_delay_max")
    )

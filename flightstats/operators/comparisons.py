"""Carriers compared with their peers, with their own past and with what was first reported,
and the connections that their delays broke.

All but the connections work on per-month sums, so a busy route or carrier costs one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightstats.functions import clock_minutes, count_where, flight_date, is_cancelled, is_completed, rounded_percent, utc_midnight
from flightstats.functions.columns import trim_code
from flightstats.operators.versions import by_day, latest_flight_versions
from flightstats.schema import NATURAL_KEY, STORED_COLUMNS
from flightstats.sources.scratch import scratch_path

ROUTE = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]


def carrier_delay_vs_peers(df: DataFrame, min_flights: int = 500) -> DataFrame:
    """Each carrier's mean arrival delay beside that of other carriers on the same routes in the same months.

    A carrier is known by its trimmed, upper-cased code.  Only flights that have peers are compared.
    """
    place = [*ROUTE, "YEAR", "MONTH"]
    sums = (
        df.filter(is_completed())
        .dropna(subset=["ARR_DELAY", "OP_UNIQUE_CARRIER", "MONTH", *ROUTE])
        .groupBy(trim_code("OP_UNIQUE_CARRIER").alias("carrier"), *place)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("ARR_DELAY").alias("minutes"))
    )
    everyone = Window.partitionBy(*place)
    peers = sums.withColumn("peers", F.sum("n").over(everyone) - F.col("n")).withColumn(
        "peer_delay", F.try_divide(F.sum("minutes").over(everyone) - F.col("minutes"), F.col("peers"))
    )
    compared = F.sum(F.when(F.col("peers") > 0, F.col("n")).otherwise(0))
    own = F.try_divide(F.sum(F.when(F.col("peers") > 0, F.col("minutes"))), compared)
    others = F.try_divide(F.sum(F.when(F.col("peers") > 0, F.col("peer_delay") * F.col("n"))), compared)
    totals = peers.groupBy("carrier").agg(
        F.sum("n").alias("num_flights"), compared.alias("compared_flights"), own.alias("arrdelay_mean"), others.alias("peer_mean")
    )
    return totals.filter(F.col("num_flights") >= min_flights).withColumn("excess", F.col("arrdelay_mean") - F.col("peer_mean"))


def carrier_delay_trend_by_route(df: DataFrame, months: int = 3) -> DataFrame:
    """Monthly mean arrival delay per carrier and route, with its moving average over ``months`` calendar months.

    Months without completed flights take their place in the average's span but add no value.
    """
    monthly = (
        df.filter(is_completed() & F.col("MONTH").between(1, 12))
        .dropna(subset=["ARR_DELAY", "OP_UNIQUE_CARRIER", *ROUTE])
        .groupBy(
            F.col("OP_UNIQUE_CARRIER").alias("carrier"),
            F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
            F.col("DEST_AIRPORT_ID").alias("dest_airport_id"),
            F.col("YEAR").alias("year"),
            F.col("MONTH").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("ARR_DELAY").alias("arr_delay_mean"))
    )
    span = (
        Window.partitionBy("carrier", "origin_airport_id", "dest_airport_id")
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(1 - months, 0)
    )
    return monthly.withColumn("moving_mean_3m", F.avg("arr_delay_mean").over(span)).withColumn(
        "months_averaged", F.count(F.lit(1)).over(span).cast("int")
    )


def report_restatements(df: DataFrame) -> DataFrame:
    """Each carrier's monthly figures as first reported and as they stand now.

    The first report of a month holds what had landed by the end (UTC) of the month after it.  In both
    states only a flight's latest version counts.
    """
    rows = df.select(*STORED_COLUMNS).filter(F.col("OP_UNIQUE_CARRIER").isNotNull() & F.col("MONTH").between(1, 12)).distinct()
    month = F.make_date("YEAR", F.when(F.col("MONTH").between(1, 12), F.col("MONTH")), F.lit(1))
    early = F.col("landed_at") < utc_midnight(F.add_months(month, 2))
    versions = Window.partitionBy(*NATURAL_KEY)
    states = rows.withColumn("early", F.when(early, F.col("landed_at"))).select(
        "*",
        (F.col("early") == F.max("early").over(versions)).alias("first"),
        (F.col("landed_at") == F.max("landed_at").over(versions)).alias("latest"),
    )

    def figures(state: str) -> list:
        current = F.col(state)
        flights = count_where(current)
        return [
            flights.alias(f"{state}_flights"),
            rounded_percent(count_where(current & is_cancelled()), flights).alias(f"{state}_cancellation_rate"),
            F.round(F.avg(F.when(current & is_completed(), F.col("ARR_DELAY"))), 2).alias(f"{state}_arr_delay_mean"),
        ]

    found = states.groupBy(
        F.col("OP_UNIQUE_CARRIER").alias("carrier"), F.col("YEAR").alias("year"), F.col("MONTH").alias("month")
    ).agg(*figures("first"), *figures("latest"))
    measures = [f"{state}_{m}" for m in ("flights", "cancellation_rate", "arr_delay_mean") for state in ("first", "latest")]
    return found.select("carrier", "year", "month", *measures)


def missed_connections(df: DataFrame, shortest: int = 45, longest: int = 180, walk: int = 30) -> DataFrame:
    """Scheduled connections per carrier and airport, and those that delays or cancellations broke.

    A connection leaves ``shortest`` to ``longest`` minutes after the scheduled arrival and does not lead
    back; it needs ``walk`` minutes in fact.  Flights are joined by carrier, airport and a slot of time as
    long as that span, so one task holds a few hours of an airport, never all of it.  Their latest versions are
    stored first, in the columns needed, as they are read both as arrivals and as departures.
    """
    known = df.dropna(subset=NATURAL_KEY).withColumn("day", F.unix_date(flight_date())).filter(F.col("day").isNotNull())
    timed = latest_flight_versions(by_day(known)).dropna(subset=["DEST_AIRPORT_ID", "CRS_DEP_TIME", "CRS_ARR_TIME"])
    path = scratch_path(df.sparkSession, "timed-flights")
    timed.select(*NATURAL_KEY, "DEST_AIRPORT_ID", "CRS_DEP_TIME", "CRS_ARR_TIME", "DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED").write.parquet(path)
    current = df.sparkSession.read.parquet(path)
    midnight = F.unix_date(flight_date()).cast("long") * 1440
    next_day = F.when(F.col("CRS_ARR_TIME") < F.col("CRS_DEP_TIME"), 1440).otherwise(0)
    width = longest - shortest + 1
    arrivals = current.groupBy(
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("DEST_AIRPORT_ID").alias("airport_id"),
        F.col("ORIGIN_AIRPORT_ID").alias("came_from"),
        (midnight + clock_minutes("CRS_ARR_TIME") + next_day).alias("due"),
        F.when(is_completed(), F.col("ARR_DELAY")).alias("arr_delay"),
    ).agg(F.count(F.lit(1)).alias("n_in"))
    departures = current.groupBy(
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("ORIGIN_AIRPORT_ID").alias("airport_id"),
        F.col("DEST_AIRPORT_ID").alias("goes_to"),
        (midnight + clock_minutes("CRS_DEP_TIME")).alias("leaves"),
        F.when(F.col("CANCELLED") == 0, F.col("DEP_DELAY")).alias("dep_delay"),
    ).agg(F.count(F.lit(1)).alias("n_out"))
    slot = F.floor((F.col("due") + shortest) / width)
    pairs = (
        arrivals.withColumn("slot", F.explode(F.array(slot, slot + 1)))
        .join(departures.withColumn("slot", F.floor(F.col("leaves") / width)), ["carrier", "airport_id", "slot"])
        .withColumn("gap", F.col("leaves") - F.col("due"))
        .filter(F.col("gap").between(shortest, longest) & (F.col("goes_to") != F.col("came_from")))
    )
    both = F.col("n_in") * F.col("n_out")
    made = F.col("gap") + F.col("dep_delay") - F.col("arr_delay") >= walk
    found = pairs.groupBy("carrier", "airport_id").agg(
        F.sum(both).alias("connections"), F.sum(F.when(made, 0).otherwise(both)).alias("missed")
    )
    return found.withColumn("missed_pct", F.col("missed") / F.col("connections") * 100)

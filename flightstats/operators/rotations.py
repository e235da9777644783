"""Aircraft rotations and gate-to-gate times, from flight records with tail numbers and taxi times.

Records are reduced to the columns a measure needs before repeated records collapse.
Rotations are windows over one aircraft's legs of one date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightstats.functions import clock_minutes, count_where, flight_date, is_completed
from flightstats.functions.columns import trim_code

LATE_MINUTES = 15


def aircraft_legs(records: DataFrame) -> DataFrame:
    """Completed legs with their ``aircraft`` and ``flight_date``; a repeated record counts once.

    Legs without a tail number, a valid date, both airports, a scheduled departure or delays are left out.
    """
    legs = records.filter(is_completed()).select(
        "record_id",
        flight_date().alias("flight_date"),
        trim_code("TAIL_NUM").alias("aircraft"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("ORIGIN_AIRPORT_ID").alias("origin"),
        F.col("DEST_AIRPORT_ID").alias("dest"),
        "CRS_DEP_TIME",
        "CRS_ELAPSED_TIME",
        "DEP_DELAY",
        "ARR_DELAY",
    )
    needed = ["flight_date", "origin", "dest", "CRS_DEP_TIME", "DEP_DELAY", "ARR_DELAY"]
    return legs.dropna(subset=needed).filter(F.col("aircraft") != "").dropDuplicates(["record_id"])


def _day_of_aircraft():
    return Window.partitionBy("aircraft", "flight_date").orderBy("CRS_DEP_TIME", "record_id")


def knock_on_delays(records: DataFrame) -> DataFrame:
    """Chains of late flights caused by one late flight of the same aircraft on the same date.

    A leg is knocked on when it leaves 15 or more minutes late from where the aircraft's previous leg
    arrived 15 or more minutes late.  Each chain starts with a leg that is not knocked on.
    """
    day = _day_of_aircraft()
    before = F.lag(F.struct("dest", "ARR_DELAY")).over(day)
    hit = (F.col("DEP_DELAY") >= LATE_MINUTES) & (before["ARR_DELAY"] >= LATE_MINUTES) & (before["dest"] == F.col("origin"))
    legs = aircraft_legs(records).withColumn("hit", F.coalesce(hit, F.lit(False)))
    chained = legs.withColumn("chain", F.sum(F.when(F.col("hit"), 0).otherwise(1)).over(day))
    root = F.max(F.when(~F.col("hit"), F.struct("record_id", "carrier", "origin", "ARR_DELAY")))
    chains = chained.groupBy("aircraft", "flight_date", "chain").agg(
        root.alias("root"),
        count_where(F.col("hit")).alias("knocked_on_legs"),
        F.sum(F.when(F.col("hit"), F.col("DEP_DELAY"))).alias("knocked_on_minutes"),
    )
    return chains.filter(F.col("knocked_on_legs") > 0).select(
        F.col("root.record_id").alias("root_record_id"),
        "flight_date",
        "aircraft",
        F.col("root.carrier").alias("carrier"),
        F.col("root.origin").alias("root_origin_airport_id"),
        F.col("root.ARR_DELAY").alias("root_arr_delay"),
        "knocked_on_legs",
        "knocked_on_minutes",
    )


def turnaround_times(records: DataFrame) -> DataFrame:
    """Planned and actual ground minutes per airport and departing carrier, and late arrivals that left on time.

    Neighbouring legs of an aircraft form a turnaround when the second leaves from where the first ended
    and was planned to leave no earlier than the first's planned arrival.
    """
    legs = aircraft_legs(records).filter(F.col("CRS_ELAPSED_TIME").isNotNull())
    start = clock_minutes("CRS_DEP_TIME")
    before = F.lag(F.struct("dest", "ARR_DELAY", (start + F.col("CRS_ELAPSED_TIME")).alias("due"))).over(_day_of_aircraft())
    pairs = (
        legs.withColumn("before", before)
        .filter(F.col("before.dest") == F.col("origin"))
        .withColumn("planned", start - F.col("before.due"))
        .filter(F.col("planned") >= 0)
    )
    late_in = F.col("before.ARR_DELAY") >= LATE_MINUTES
    return pairs.groupBy(F.col("origin").alias("airport_id"), "carrier").agg(
        F.count(F.lit(1)).alias("turnarounds"),
        F.avg("planned").alias("planned_mean"),
        F.avg(F.col("planned") + F.col("DEP_DELAY") - F.col("before.ARR_DELAY")).alias("actual_mean"),
        count_where(late_in).alias("late_in"),
        count_where(late_in & (F.col("DEP_DELAY") < LATE_MINUTES)).alias("recovered"),
    )


def taxi_and_airtime_profile(records: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """Spread of scheduled and actual gate-to-gate minutes per route, and mean taxi and air time.

    Records are first counted per (route, scheduled, actual minutes); the exact percentiles come from
    running counts over that table, so a busy route never sorts its single flights.
    """
    route = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]
    parts = ["TAXI_OUT", "AIR_TIME", "TAXI_IN"]
    times = {"scheduled": "CRS_ELAPSED_TIME", "actual": "ACTUAL_ELAPSED_TIME"}
    flights = (
        records.filter(is_completed())
        .select("record_id", *route, *times.values(), *parts)
        .dropna(subset=[*route, *times.values()])
        .dropDuplicates(["record_id"])
    )
    counted = flights.groupBy(*route, *times.values()).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"{c}_sum") for c in parts],
        *[F.count(c).alias(f"{c}_n") for c in parts],
    )
    ranked = counted.withColumn("all", F.sum("n").over(Window.partitionBy(*route)))
    for name, column in times.items():
        up_to = Window.partitionBy(*route).orderBy(column).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = ranked.withColumn(f"{name}_up_to", F.sum("n").over(up_to))
    spread = [
        F.min(F.when(F.col(f"{name}_up_to") * 100 >= F.col("all") * p, F.col(column))).cast("double").alias(f"{name}_p{p}")
        for name, column in times.items()
        for p in percentiles
    ]
    over = F.sum(F.when(F.col("ACTUAL_ELAPSED_TIME") > F.col("CRS_ELAPSED_TIME"), F.col("n")).otherwise(0))
    return ranked.groupBy(F.col(route[0]).alias("origin_airport_id"), F.col(route[1]).alias("dest_airport_id")).agg(
        F.sum("n").alias("flights"),
        *spread,
        (over * 100 / F.sum("n")).alias("over_schedule_pct"),
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(f"{c.lower()}_mean") for c in parts],
    )

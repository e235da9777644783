"""Where aircraft are between their flights: the last known airport, and how many stand at an airport at once; and how
many different aircraft carriers use.

The first two follow one aircraft or airport through time.  The time is cut into slots of a day, so that a busy airport or a
placeholder tail number with a large share of all rows is spread over many tasks: each slot is worked through by
itself, and one summary row per slot carries over what the slots before it left behind.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightstats.functions import clock_minutes, flight_date, is_operated
from flightstats.functions.columns import trim_code

SLOT_MINUTES = 1440


def _timestamp(minutes: Column) -> Column:
    """The instant that lies ``minutes`` after the start of 1970 in UTC."""
    return F.timestamp_micros((minutes * 60_000_000).cast("long"))


def _slot(minutes: Column) -> Column:
    return F.floor(minutes / SLOT_MINUTES)


def operated_legs(records: DataFrame) -> DataFrame:
    """One row per operated record with a tail number, a valid date, an origin and a departure time.

    ``departed`` and ``arrived`` are in minutes since 1970; ``arrived`` and ``dest`` are NULL for legs without an
    arrival: diverted ones and those without a destination or elapsed time.
    """
    departed = F.unix_date(flight_date()) * 1440.0 + clock_minutes("CRS_DEP_TIME") + F.col("DEP_DELAY")
    lands = (F.col("DIVERTED") == 0) & F.col("DEST_AIRPORT_ID").isNotNull() & F.col("ACTUAL_ELAPSED_TIME").isNotNull()
    legs = records.filter(is_operated()).select(
        "record_id",
        trim_code("TAIL_NUM").alias("aircraft"),
        F.col("ORIGIN_AIRPORT_ID").alias("origin"),
        departed.alias("departed"),
        F.when(lands, F.col("DEST_AIRPORT_ID")).alias("dest"),
        F.when(lands, departed + F.col("ACTUAL_ELAPSED_TIME")).alias("arrived"),
    )
    return legs.dropna(subset=["origin", "departed"]).filter(F.col("aircraft") != "").dropDuplicates(["record_id"])


def aircraft_last_position(records: DataFrame) -> DataFrame:
    """Each departure with the aircraft's latest arrival at or before it, however long ago, and whether the aircraft
    has moved since without a recorded flight.

    Of arrivals at one time the greatest ``record_id`` counts.  A departure's own arrival never does, even if wrong
    times place it before the departure: then the arrival before that one is taken.
    """
    legs = operated_legs(records)
    event = lambda at, leaves, airport: legs.select(
        "aircraft", F.col(at).alias("at"), F.lit(leaves).alias("leaves"), "record_id", F.col(airport).alias("airport"), (F.col("arrived") <= F.col("departed")).alias("backwards")
    )
    events = event("arrived", 0, "dest").dropna(subset=["at"]).unionByName(event("departed", 1, "origin"))
    events = events.withColumn("slot", _slot(F.col("at"))).withColumn("arrival", F.when(F.col("leaves") == 0, F.struct("at", "record_id", "airport")))
    in_slot = Window.partitionBy("aircraft", "slot").orderBy("at", "leaves", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    slots_before = Window.partitionBy("aircraft").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = events.groupBy("aircraft", "slot").agg(F.max("arrival").alias("last"))
    carried = slots.select("aircraft", "slot", F.last("last", ignorenulls=True).over(slots_before).alias("carried"))
    placed = events.withColumn("before", F.last("arrival", ignorenulls=True).over(in_slot)).join(carried, ["aircraft", "slot"])
    placed = placed.withColumn("before", F.coalesce("before", "carried"))
    before_own = placed.filter("leaves = 0 and backwards").select("record_id", F.col("before").alias("before_own"))
    own = F.col("before.record_id") == F.col("record_id")
    last = F.when(own, F.col("before_own")).otherwise(F.col("before"))
    return placed.filter("leaves = 1").join(before_own, "record_id", "left").withColumn("last", last).select(
        "record_id",
        "aircraft",
        F.col("airport").alias("origin_airport_id"),
        _timestamp(F.col("at")).alias("departed_at"),
        F.col("last.airport").alias("last_airport_id"),
        _timestamp(F.col("last.at")).alias("last_arrived_at"),
        (F.col("last.airport") != F.col("airport")).alias("moved_unseen"),
    )


def airport_parking_peaks(records: DataFrame) -> DataFrame:
    """Per airport the stays of aircraft between two legs, the most under way at one moment, and the first such moment.

    A stay begins with an arrival if the aircraft's very next leg leaves from that airport later, and ends just before
    that departure.
    """
    legs = operated_legs(records).withColumn("slot", _slot(F.col("departed")))
    leg = F.struct("departed", "record_id", "origin")
    in_slot = Window.partitionBy("aircraft", "slot").orderBy("departed", "record_id")
    slots = legs.groupBy("aircraft", "slot").agg(F.min(leg).alias("first"))
    following = slots.select("aircraft", "slot", F.lead("first").over(Window.partitionBy("aircraft").orderBy("slot")).alias("following"))
    paired = legs.withColumn("next", F.lead(leg).over(in_slot)).join(following, ["aircraft", "slot"]).withColumn("next", F.coalesce("next", "following"))
    stays = paired.filter((F.col("next.origin") == F.col("dest")) & (F.col("next.departed") > F.col("arrived")))
    change = F.explode(F.array(F.struct(F.col("arrived").alias("at"), F.lit(1).alias("n")), F.struct(F.col("next.departed").alias("at"), F.lit(-1).alias("n"))))
    changes = stays.select(F.col("dest").alias("airport_id"), change.alias("change")).groupBy("airport_id", F.col("change.at").alias("at"))
    changes = changes.agg(F.sum("change.n").alias("n"), F.count(F.when(F.col("change.n") > 0, 1)).alias("begun")).withColumn("slot", _slot(F.col("at")))
    # Aircraft there when a slot begins, and the highest count within it.
    there = F.sum("n").over(Window.partitionBy("airport_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    begins = changes.groupBy("airport_id", "slot").agg(F.sum("n").alias("n")).select("airport_id", "slot", F.coalesce(there, F.lit(0)).alias("there"))
    within = F.sum("n").over(Window.partitionBy("airport_id", "slot").orderBy("at"))
    counted = changes.withColumn("within", within).join(begins, ["airport_id", "slot"]).withColumn("parked", F.col("within") + F.col("there"))
    peak = F.max(F.struct("parked", (-F.col("at")).alias("back")))
    return counted.groupBy("airport_id").agg(F.sum("begun").alias("stays"), peak.alias("peak")).select(
        "airport_id", "stays", F.col("peak.parked").alias("peak_aircraft"), _timestamp(-F.col("peak.back")).alias("peak_at")
    )


def fleet_use(records: DataFrame) -> DataFrame:
    """Different aircraft and operated flights at all eight levels of carrier, origin airport and month.

    A column that a level doesn't tell apart is NULL and stands for all.  Records that lack a value count only at levels
    without that column.  Records are first counted per aircraft, so that a level's aircraft are counted from one row
    each, in one reading of the records.
    """
    levels = ["carrier", "airport_id", "month"]
    flights = (
        records.filter(is_operated())
        .select(
            "record_id",
            trim_code("TAIL_NUM").alias("aircraft"),
            F.col("OP_UNIQUE_CARRIER").alias("carrier"),
            F.col("ORIGIN_AIRPORT_ID").alias("airport_id"),
            F.struct("YEAR", "MONTH", F.lit(1).alias("DAY")).alias("begun"),
        )
        .filter(F.col("aircraft") != "")
        .dropDuplicates(["record_id"])
        .withColumn("month", flight_date("begun.YEAR", "begun.MONTH", "begun.DAY"))
    )
    counted = flights.groupBy(*levels, "aircraft").agg(F.count(F.lit(1)).alias("flights"))
    sets = [[*chosen, "aircraft"] for n in range(4) for chosen in combinations(levels, n)]
    missing = [(F.grouping(c) == 0) & F.col(c).isNull() for c in levels]
    each = counted.groupingSets(sets, *levels, "aircraft").agg(F.sum("flights").alias("flights"), (missing[0] | missing[1] | missing[2]).alias("missing"))
    return each.filter("not missing").groupBy(*levels).agg(F.count(F.lit(1)).alias("aircraft"), F.sum("flights").alias("flights"))

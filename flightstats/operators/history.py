"""The history of delivered flight versions, and reports as they stood on any past date.

A version is a distinct delivered row.  It is valid from its landing until the flight's next later landing, and
open-ended until then.  A new delivery ends versions and adds others but never changes what was valid before it, so a
report drawn for a past date stays as it was.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.functions import count_where, is_operated, round_half_up, rounded_percent
from flightstats.operators.prepare import DEFAULT_CARRIERS, for_carriers
from flightstats.operators.versions import by_day
from flightstats.schema import NATURAL_KEY, STORED_COLUMNS


def flight_history(flights: DataFrame) -> DataFrame:
    """Every distinct row of ``flights`` with ``valid_from`` and ``valid_to`` (exclusive, NULL while valid).

    Versions of a flight that land together are valid together; a NULL in the flight's key matches NULL.
    """
    later = Window.partitionBy(*NATURAL_KEY).orderBy(F.unix_micros("landed_at")).rangeBetween(1, Window.unboundedFollowing)
    versions = by_day(flights.select(*STORED_COLUMNS)).distinct()
    return versions.withColumns({"valid_from": F.col("landed_at"), "valid_to": F.min("landed_at").over(later)})


def write_history(flights: DataFrame, path: str) -> None:
    """Write the flight history to a new folder; reports read it without the windows behind it."""
    flight_history(flights).write.parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _utc_date(instant: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def monthly_report_as_of(history: DataFrame, carriers: Iterable[str] = DEFAULT_CARRIERS) -> DataFrame:
    """The monthly report of ``carriers`` for every UTC date on which rows landed, from the versions valid at its end.

    Versions are first added up by month, carrier and the dates between which they are valid.  Only these few sums are
    matched with the dates, so the flights are read once, however many dates are asked for.
    """
    dates = history.select(_utc_date("valid_from").alias("as_of")).distinct()
    delay = F.when(is_operated(), F.col("DEP_DELAY"))
    sums = (
        for_carriers(history, carriers)
        .filter(F.col("MONTH").isNotNull())
        .groupBy("MONTH", "OP_UNIQUE_CARRIER", _utc_date("valid_from").alias("first"), _utc_date("valid_to").alias("end"))
        .agg(
            F.sum(delay).alias("delay_sum"),
            F.count(delay).alias("delays"),
            F.min(delay).alias("delay_min"),
            F.max(delay).alias("delay_max"),
            F.sum("CANCELLED").alias("cancelled"),
            F.count(F.lit(1)).alias("versions"),
            count_where(is_operated()).alias("operated"),
        )
    )
    valid = (F.col("first") <= F.col("as_of")) & (F.col("end").isNull() | (F.col("end") > F.col("as_of")))
    return (
        sums.join(F.broadcast(dates), valid)
        .groupBy("as_of", F.col("MONTH").alias("month"), F.col("OP_UNIQUE_CARRIER").alias("airline"))
        .agg(
            round_half_up(F.try_divide(F.sum("delay_sum"), F.sum("delays")), 2).alias("dep_delay_mean"),
            F.min("delay_min").alias("dep_delay_min"),
            F.max("delay_max").alias("dep_delay_max"),
            rounded_percent(F.sum("cancelled"), F.sum("versions")).alias("cancellation_rate"),
            F.sum("operated").alias("operated"),
        )
        .filter("operated > 0")
        .drop("operated")
    )

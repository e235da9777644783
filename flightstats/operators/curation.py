"""The cleaned flight table that analyses start from, and the rows kept out of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.functions import flight_date
from flightstats.functions.columns import trim_code
from flightstats.operators.versions import by_day, latest_flight_versions
from flightstats.schema import STORED_COLUMNS


def checked_flights(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight row with its carrier code cleaned, its date, the names of its carrier and airports, and
    ``reasons``, which lists why the row is unusable and is empty for a good one.

    The lookups hold one row per carrier and airport and are broadcast.
    """
    names = F.broadcast(carriers.select(F.col("carrier_code").alias("OP_UNIQUE_CARRIER"), "carrier_name"))
    rows = flights.select(*STORED_COLUMNS).withColumn("OP_UNIQUE_CARRIER", trim_code("OP_UNIQUE_CARRIER"))
    rows = rows.withColumn("flight_date", flight_date()).join(names, "OP_UNIQUE_CARRIER", "left")
    for end in ("origin", "dest"):
        codes = airports.select(F.col("airport_id").alias(f"{end.upper()}_AIRPORT_ID"), F.col("airport_code").alias(f"{end}_code"))
        rows = rows.join(F.broadcast(codes), f"{end.upper()}_AIRPORT_ID", "left")
    flag = lambda c: ~F.coalesce(F.col(c).isin(0.0, 1.0), F.lit(False))
    faults = {
        "invalid date": F.col("flight_date").isNull(),
        "unknown carrier": F.col("carrier_name").isNull(),
        "no flight number": F.col("OP_CARRIER_FL_NUM").isNull(),
        "unknown origin": F.col("origin_code").isNull(),
        "unknown destination": F.col("dest_code").isNull(),
        "invalid cancellation flag": flag("CANCELLED"),
        "invalid diversion flag": flag("DIVERTED"),
    }
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return rows.select(*STORED_COLUMNS, "flight_date", "carrier_name", "origin_code", "dest_code", reasons.alias("reasons"))


def curated_flights(checked: DataFrame) -> DataFrame:
    """The latest version of every usable flight; rows that are equal after cleaning collapse."""
    extra = ["flight_date", "carrier_name", "origin_code", "dest_code"]
    return latest_flight_versions(by_day(checked.filter(F.size("reasons") == 0)), extra)


def quarantined_flights(checked: DataFrame) -> DataFrame:
    """Unusable rows with the reasons, repeated rows every time."""
    return checked.filter(F.size("reasons") > 0)

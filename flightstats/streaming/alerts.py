"""Warnings of departures whose aircraft is late, from two streams: arrivals and planned departures.

Both streams are kept in state and joined on the aircraft and the airport, so it doesn't matter which side lands
first or how much later the other one follows.  Alerts are written per micro-batch under the batch's own folder: a
batch run again after a stop replaces its output, and none is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightstats.functions import clock_minutes, flight_date, is_completed
from flightstats.functions.columns import trim_code
from flightstats.streaming.jobs import BATCH_COLUMN, _start, _write_batch

LATE_MINUTES, TURNAROUND_MINUTES = 15, 30


def _at(minutes):
    return F.timestamp_micros((minutes * 60_000_000).cast("long"))


def _planned(records: DataFrame) -> DataFrame:
    """Records with a tail number, and their planned departure in minutes since 1970."""
    planned = F.unix_date(flight_date()) * 1440.0 + clock_minutes("CRS_DEP_TIME")
    named = records.withColumns({"aircraft": trim_code("TAIL_NUM"), "planned": planned})
    return named.filter((F.col("aircraft") != "") & F.col("planned").isNotNull())


def turnaround_alerts(arrivals: DataFrame, departures: DataFrame, turnaround: float = TURNAROUND_MINUTES, late_by: str | None = None) -> DataFrame:
    """Late arrivals with the planned departures of the same aircraft from there that they endanger.

    A departure is in danger if it was planned at or after the planned arrival and less than ``turnaround`` minutes
    after the actual one.  Both inputs are extended flight records, as streams or tables; a repeated ``record_id``
    counts once.

    Streams keep all records in state by default, so pairs are found however far apart they land.  With ``late_by``, an
    interval such as ``60 days``, records of flights further behind the newest ones are ignored and state is dropped.
    """
    due = F.col("planned") + F.col("CRS_ELAPSED_TIME")
    late = _planned(arrivals).filter(is_completed() & (F.col("ARR_DELAY") >= LATE_MINUTES)).select(
        F.col("record_id").alias("arrival_record_id"),
        F.col("aircraft").alias("arriving"),
        F.col("DEST_AIRPORT_ID").alias("airport_id"),
        _at(due).alias("due_at"),
        _at(due + F.col("ARR_DELAY")).alias("arrived_at"),
    )
    leaving = _planned(departures).select(
        F.col("record_id").alias("departure_record_id"), "aircraft", F.col("ORIGIN_AIRPORT_ID").alias("origin"), _at(F.col("planned")).alias("leaves_at")
    )
    late, leaving = late.dropna(), leaving.dropna()
    if late_by:
        late, leaving = late.withWatermark("due_at", late_by), leaving.withWatermark("leaves_at", late_by)
        late, leaving = late.dropDuplicatesWithinWatermark(["arrival_record_id"]), leaving.dropDuplicatesWithinWatermark(["departure_record_id"])
    else:
        late, leaving = late.dropDuplicates(["arrival_record_id"]), leaving.dropDuplicates(["departure_record_id"])
    endangered = (
        (F.col("arriving") == F.col("aircraft"))
        & (F.col("airport_id") == F.col("origin"))
        & (F.col("leaves_at") >= F.col("due_at"))
        & (F.col("leaves_at") < F.col("arrived_at") + F.make_dt_interval(mins=F.lit(turnaround).cast("int")))
        & (F.col("arrival_record_id") != F.col("departure_record_id"))
    )
    ground = (F.unix_micros("leaves_at") - F.unix_micros("arrived_at")) / 60_000_000
    return late.join(leaving, endangered).select("arrival_record_id", "departure_record_id", "airport_id", ground.alias("ground_minutes"))


def start_turnaround_alerts(
    arrivals: DataFrame, departures: DataFrame, alerts_path: str, checkpoint: str, trigger: dict | None = None, late_by: str | None = None
) -> StreamingQuery:
    """Append the alerts of two streams of extended flight records to a table as they advance."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, alerts_path, batch_id)

    alerts = turnaround_alerts(arrivals, departures, late_by=late_by)
    return _start(alerts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.parquet(alerts_path).drop(BATCH_COLUMN)

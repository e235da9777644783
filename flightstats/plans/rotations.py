"""Aircraft rotations, turnarounds and gate-to-gate times from the extended flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import rotations as ops
from flightstats.plans.sqltext import COMPLETED, valid_date
from flightstats.sources.files import read_table

_LEGS = f"""
legs AS (
  SELECT DISTINCT ON (record_id) *, {valid_date()} AS flight_date, upper(trim(TAIL_NUM, ' ' || chr(9) || chr(160))) AS aircraft
  FROM extended_flights
  WHERE {COMPLETED} AND {valid_date()} IS NOT NULL AND trim(TAIL_NUM, ' ' || chr(9) || chr(160)) <> '' AND ORIGIN_AIRPORT_ID IS NOT NULL
    AND DEST_AIRPORT_ID IS NOT NULL AND CRS_DEP_TIME IS NOT NULL AND DEP_DELAY IS NOT NULL AND ARR_DELAY IS NOT NULL)"""
_DAY = "(PARTITION BY aircraft, flight_date ORDER BY CRS_DEP_TIME, record_id)"

KNOCK_ON_DELAYS_SQL = f"""
WITH {_LEGS},
h AS (SELECT *, coalesce(DEP_DELAY >= 15 AND lag(ARR_DELAY) OVER {_DAY} >= 15 AND lag(DEST_AIRPORT_ID) OVER {_DAY} = ORIGIN_AIRPORT_ID, false) AS hit FROM legs),
c AS (SELECT *, count(*) FILTER (NOT hit) OVER {_DAY} AS chain FROM h)
SELECT r.record_id AS root_record_id, r.flight_date, r.aircraft, r.OP_UNIQUE_CARRIER AS carrier, r.ORIGIN_AIRPORT_ID AS root_origin_airport_id,
       r.ARR_DELAY AS root_arr_delay, count(*) AS knocked_on_legs, sum(k.DEP_DELAY) AS knocked_on_minutes
FROM c r JOIN c k ON r.aircraft = k.aircraft AND r.flight_date = k.flight_date AND r.chain = k.chain AND NOT r.hit AND k.hit
GROUP BY ALL
"""

TURNAROUND_TIMES_SQL = f"""
WITH {_LEGS},
t AS (SELECT *, CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS leaves FROM legs WHERE CRS_ELAPSED_TIME IS NOT NULL),
p AS (
  SELECT *, leaves - lag(leaves + CRS_ELAPSED_TIME) OVER {_DAY} AS planned, lag(ARR_DELAY) OVER {_DAY} AS late, lag(DEST_AIRPORT_ID) OVER {_DAY} AS ended
  FROM t)
SELECT ORIGIN_AIRPORT_ID AS airport_id, OP_UNIQUE_CARRIER AS carrier, count(*) AS turnarounds, avg(planned) AS planned_mean,
       avg(planned + DEP_DELAY - late) AS actual_mean, count(*) FILTER (late >= 15) AS late_in, count(*) FILTER (late >= 15 AND DEP_DELAY < 15) AS recovered
FROM p WHERE ended = ORIGIN_AIRPORT_ID AND planned >= 0 GROUP BY ALL
"""


def _percentiles(column: str, name: str) -> str:
    ranked = f"list_sort(list({column}))"
    return ", ".join(f"CAST({ranked}[(count(*) * {p} + 99) // 100] AS DOUBLE) AS {name}_p{p}" for p in (10, 50, 90))


TAXI_AND_AIRTIME_PROFILE_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (record_id) * FROM extended_flights
  WHERE {COMPLETED} AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL AND CRS_ELAPSED_TIME IS NOT NULL AND ACTUAL_ELAPSED_TIME IS NOT NULL)
SELECT ORIGIN_AIRPORT_ID AS origin_airport_id, DEST_AIRPORT_ID AS dest_airport_id, count(*) AS flights,
       {_percentiles("CRS_ELAPSED_TIME", "scheduled")}, {_percentiles("ACTUAL_ELAPSED_TIME", "actual")},
       count(*) FILTER (ACTUAL_ELAPSED_TIME > CRS_ELAPSED_TIME) / count(*) * 100 AS over_schedule_pct,
       avg(TAXI_OUT) AS taxi_out_mean, avg(AIR_TIME) AS air_time_mean, avg(TAXI_IN) AS taxi_in_mean
FROM f GROUP BY ALL
"""


def knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flights that made the same aircraft's next flights late, with the damage done."""
    return ops.knock_on_delays(read_table(spark, tables_dir, "extended_flights"))


def turnaround_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned and actual ground time per airport and carrier, and late arrivals that left on time."""
    return ops.turnaround_times(read_table(spark, tables_dir, "extended_flights"))


def taxi_and_airtime_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled and actual gate-to-gate times per route, and their taxi and air time."""
    return ops.taxi_and_airtime_profile(read_table(spark, tables_dir, "extended_flights"))

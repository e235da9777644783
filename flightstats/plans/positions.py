"""Where aircraft were last seen and how many stand at each airport, from the extended flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import positions as ops
from flightstats.plans.sqltext import OPERATED, valid_date
from flightstats.sources.files import read_table

_TAIL = "trim(TAIL_NUM, ' ' || chr(9) || chr(160))"
_LEGS = f"""
legs AS (
  SELECT *, CASE WHEN DIVERTED = 0 AND ACTUAL_ELAPSED_TIME IS NOT NULL THEN DEST_AIRPORT_ID END AS dest,
         CASE WHEN DIVERTED = 0 AND DEST_AIRPORT_ID IS NOT NULL THEN departed + to_microseconds(CAST(ACTUAL_ELAPSED_TIME * 60000000 AS BIGINT)) END AS arrived
  FROM (
    SELECT DISTINCT ON (record_id) record_id, upper({_TAIL}) AS aircraft, ORIGIN_AIRPORT_ID AS origin, DEST_AIRPORT_ID, DIVERTED, ACTUAL_ELAPSED_TIME,
           CAST({valid_date()} AS TIMESTAMP) + to_microseconds(CAST((CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 + DEP_DELAY) * 60000000 AS BIGINT)) AS departed
    FROM extended_flights
    WHERE {OPERATED} AND {valid_date()} IS NOT NULL AND {_TAIL} <> '' AND ORIGIN_AIRPORT_ID IS NOT NULL AND CRS_DEP_TIME IS NOT NULL AND DEP_DELAY IS NOT NULL))"""

AIRCRAFT_LAST_POSITION_SQL = f"""
WITH {_LEGS},
found AS (
  SELECT d.record_id, d.aircraft, d.origin, d.departed, max({{'at': a.arrived, 'record': a.record_id, 'airport': a.dest}}) FILTER (a.record_id IS NOT NULL) AS l
  FROM legs d LEFT JOIN legs a ON a.aircraft = d.aircraft AND a.arrived <= d.departed AND a.record_id <> d.record_id
  GROUP BY ALL)
SELECT record_id, aircraft, origin AS origin_airport_id, departed AT TIME ZONE 'UTC' AS departed_at, l.airport AS last_airport_id, l.at AT TIME ZONE 'UTC' AS last_arrived_at,
       l.airport <> origin AS moved_unseen
FROM found
"""

AIRPORT_PARKING_PEAKS_SQL = f"""
WITH {_LEGS},
n AS (SELECT *, lead(origin) OVER w AS next_origin, lead(departed) OVER w AS next_departed FROM legs WINDOW w AS (PARTITION BY aircraft ORDER BY departed, record_id)),
stays AS (SELECT dest AS airport_id, arrived, next_departed FROM n WHERE next_origin = dest AND next_departed > arrived),
moments AS (
  SELECT s.airport_id, m.arrived AS moment, count(*) AS parked
  FROM stays s JOIN (SELECT DISTINCT airport_id, arrived FROM stays) m ON m.airport_id = s.airport_id AND s.arrived <= m.arrived AND m.arrived < s.next_departed
  GROUP BY ALL),
peaks AS (SELECT * FROM moments QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY parked DESC, moment) = 1)
SELECT airport_id, stays, parked AS peak_aircraft, moment AT TIME ZONE 'UTC' AS peak_at
FROM peaks JOIN (SELECT airport_id, count(*) AS stays FROM stays GROUP BY ALL) USING (airport_id)
"""

FLEET_USE_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (record_id) OP_UNIQUE_CARRIER AS carrier, ORIGIN_AIRPORT_ID AS airport_id, {valid_date(d="1")} AS month, upper({_TAIL}) AS aircraft
  FROM extended_flights WHERE {OPERATED} AND {_TAIL} <> '')
SELECT carrier, airport_id, month, count(DISTINCT aircraft) AS aircraft, count(*) AS flights
FROM f GROUP BY CUBE (carrier, airport_id, month)
HAVING NOT (grouping(carrier) = 0 AND carrier IS NULL) AND NOT (grouping(airport_id) = 0 AND airport_id IS NULL) AND NOT (grouping(month) = 0 AND month IS NULL)
"""


def aircraft_last_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.aircraft_last_position(read_table(spark, sf_dir, "extended_flights"))


def airport_parking_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.airport_parking_peaks(read_table(spark, sf_dir, "extended_flights"))


def fleet_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.fleet_use(read_table(spark, sf_dir, "extended_flights"))

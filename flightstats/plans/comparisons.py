"""Carriers compared with peers, with their own past and with first reports; broken connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import comparisons as ops
from flightstats.plans.sqltext import COMPLETED, rnd, valid_date
from flightstats.schema import NATURAL_KEY
from flightstats.sources.files import read_table

_KEY = ", ".join(NATURAL_KEY)
_ROUTE = "ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL"

CARRIER_DELAY_VS_PEERS_SQL = f"""
WITH f AS (
  SELECT upper(trim(OP_UNIQUE_CARRIER, ' ' || chr(9) || chr(160))) AS carrier, ARR_DELAY AS x,
         (ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, YEAR, MONTH) AS place
  FROM flights WHERE {COMPLETED} AND {_ROUTE} AND ARR_DELAY IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL AND MONTH IS NOT NULL),
own AS (SELECT carrier, place, count(*) AS n, sum(x) AS s FROM f GROUP BY ALL),
peers AS (SELECT a.carrier, a.place, sum(b.s) / sum(b.n) AS p FROM own a JOIN own b ON a.place = b.place AND a.carrier <> b.carrier GROUP BY ALL)
SELECT f.carrier, count(*) AS num_flights, count(p) AS compared_flights, avg(CASE WHEN p IS NOT NULL THEN x END) AS arrdelay_mean,
       avg(p) AS peer_mean, avg(CASE WHEN p IS NOT NULL THEN x END) - avg(p) AS excess
FROM f LEFT JOIN peers ON f.carrier = peers.carrier AND f.place = peers.place GROUP BY f.carrier HAVING count(*) >= 500
"""

CARRIER_DELAY_TREND_BY_ROUTE_SQL = f"""
WITH m AS (
  SELECT OP_UNIQUE_CARRIER AS carrier, ORIGIN_AIRPORT_ID AS origin_airport_id, DEST_AIRPORT_ID AS dest_airport_id,
         YEAR AS year, MONTH AS month, count(*) AS flights, avg(ARR_DELAY) AS arr_delay_mean
  FROM flights WHERE {COMPLETED} AND {_ROUTE} AND ARR_DELAY IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL AND MONTH BETWEEN 1 AND 12
  GROUP BY ALL)
SELECT a.*, avg(b.arr_delay_mean) AS moving_mean_3m, CAST(count(*) AS INTEGER) AS months_averaged
FROM m a JOIN m b ON a.carrier = b.carrier AND a.origin_airport_id = b.origin_airport_id AND a.dest_airport_id = b.dest_airport_id
  AND (a.year * 12 + a.month) - (b.year * 12 + b.month) BETWEEN 0 AND 2
GROUP BY ALL
"""


def _state(name: str, condition: str) -> str:
    return f"""{name} AS (
  SELECT OP_UNIQUE_CARRIER AS carrier, YEAR AS year, MONTH AS month, count(*) AS flights,
         {rnd("count(CASE WHEN CANCELLED = 1 THEN 1 END) / count(*) * 100", 4)} AS rate,
         {rnd(f"avg(CASE WHEN {COMPLETED} THEN ARR_DELAY END)", 2)} AS delay
  FROM (SELECT * FROM r WHERE {condition} QUALIFY landed_at = max(landed_at) OVER (PARTITION BY {_KEY})) GROUP BY ALL)"""


REPORT_RESTATEMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flights WHERE OP_UNIQUE_CARRIER IS NOT NULL AND MONTH BETWEEN 1 AND 12),
{_state("a", "landed_at < (make_date(YEAR, MONTH, 1) + INTERVAL 2 MONTH) AT TIME ZONE 'UTC'")},
{_state("b", "true")}
SELECT carrier, year, month, coalesce(a.flights, 0) AS first_flights, b.flights AS latest_flights, a.rate AS first_cancellation_rate,
       b.rate AS latest_cancellation_rate, a.delay AS first_arr_delay_mean, b.delay AS latest_arr_delay_mean
FROM b LEFT JOIN a USING (carrier, year, month)
"""

MISSED_CONNECTIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT *, datediff('day', DATE '1970-01-01', {valid_date()}) * 1440 AS midnight FROM flights
  WHERE {" AND ".join(f"{k} IS NOT NULL" for k in NATURAL_KEY)} AND {valid_date()} IS NOT NULL
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY {_KEY})),
f AS (
  SELECT *, midnight + CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS leaves,
         midnight + CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100 + CASE WHEN CRS_ARR_TIME < CRS_DEP_TIME THEN 1440 ELSE 0 END AS due
  FROM d WHERE DEST_AIRPORT_ID IS NOT NULL AND CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL),
c AS (
  SELECT a.OP_UNIQUE_CARRIER AS carrier, a.DEST_AIRPORT_ID AS airport_id,
         coalesce(a.CANCELLED = 0 AND b.CANCELLED = 0 AND a.DIVERTED = 0 AND b.leaves - a.due + b.DEP_DELAY - a.ARR_DELAY >= 30, false) AS made
  FROM f a JOIN f b ON a.OP_UNIQUE_CARRIER = b.OP_UNIQUE_CARRIER AND a.DEST_AIRPORT_ID = b.ORIGIN_AIRPORT_ID
    AND b.DEST_AIRPORT_ID <> a.ORIGIN_AIRPORT_ID AND b.leaves - a.due BETWEEN 45 AND 180)
SELECT carrier, airport_id, count(*) AS connections, count(*) FILTER (NOT made) AS missed,
       count(*) FILTER (NOT made) / count(*) * 100 AS missed_pct
FROM c GROUP BY ALL
"""


def carrier_delay_vs_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's arrival delay against other carriers' on the same routes in the same months."""
    return ops.carrier_delay_vs_peers(read_table(spark, tables_dir, "flights"))


def carrier_delay_trend_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly arrival delay per carrier and route with its three-month moving average."""
    return ops.carrier_delay_trend_by_route(read_table(spark, tables_dir, "flights"))


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and corrected deliveries changed each carrier's monthly figures."""
    return ops.report_restatements(read_table(spark, tables_dir, "flights"))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled same-carrier connections per airport, and how many were missed."""
    return ops.missed_connections(read_table(spark, tables_dir, "flights"))

"""Day- and month-ordered flight measures read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import calendar as ops
from flightstats.plans.sqltext import COMPLETED, rnd, valid_date
from flightstats.sources.files import read_table

_D = valid_date()
_COMPLETED_DATED = f"{COMPLETED} AND ARR_DELAY IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL AND {_D} IS NOT NULL"

_DAILY = f"""
SELECT OP_UNIQUE_CARRIER AS carrier, {_D} AS flight_date, count(*) AS flights,
       count(CASE WHEN CANCELLED = 1 THEN 1 END) AS cancelled
FROM flights WHERE OP_UNIQUE_CARRIER IS NOT NULL AND {_D} IS NOT NULL
GROUP BY 1, 2
"""

DAILY_FLIGHT_COUNTS_SQL = f"""
WITH d AS ({_DAILY}),
span AS (SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE AS flight_date FROM d),
c AS (SELECT DISTINCT carrier FROM d)
SELECT c.carrier, span.flight_date, coalesce(d.flights, 0) AS flights, coalesce(d.cancelled, 0) AS cancelled
FROM c CROSS JOIN span LEFT JOIN d ON d.carrier = c.carrier AND d.flight_date = span.flight_date
"""

CUMULATIVE_CANCELLATIONS_SQL = f"""
SELECT carrier, flight_date, flights, cancelled,
       CAST(sum(cancelled) OVER (PARTITION BY carrier, year(flight_date) ORDER BY flight_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cancelled_ytd
FROM ({_DAILY}) d
"""

ROLLING_ON_TIME_7D_SQL = f"""
SELECT a.carrier, a.flight_date, sum(b.flights) AS flights_7d,
       {rnd("sum(b.on_time) / sum(b.flights) * 100", 2)} AS on_time_pct_7d
FROM (SELECT OP_UNIQUE_CARRIER AS carrier, {_D} AS flight_date, count(*) AS flights,
             count(CASE WHEN ARR_DELAY < 15 THEN 1 END) AS on_time
      FROM flights WHERE {_COMPLETED_DATED} GROUP BY 1, 2) a
JOIN (SELECT OP_UNIQUE_CARRIER AS carrier, {_D} AS flight_date, count(*) AS flights,
             count(CASE WHEN ARR_DELAY < 15 THEN 1 END) AS on_time
      FROM flights WHERE {_COMPLETED_DATED} GROUP BY 1, 2) b
  ON a.carrier = b.carrier AND b.flight_date BETWEEN a.flight_date - 6 AND a.flight_date
GROUP BY 1, 2
"""

MONTH_OVER_MONTH_DELAY_SQL = f"""
WITH m AS (
  SELECT OP_UNIQUE_CARRIER AS carrier, YEAR AS year, MONTH AS month, {rnd("avg(ARR_DELAY)", 2)} AS arr_delay_mean
  FROM flights WHERE {_COMPLETED_DATED} GROUP BY 1, 2, 3)
SELECT m.carrier, m.year, m.month, m.arr_delay_mean, p.arr_delay_mean AS prev_arr_delay_mean,
       {rnd("m.arr_delay_mean - p.arr_delay_mean", 2)} AS change
FROM m LEFT JOIN m p ON p.carrier = m.carrier AND p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

DELAY_STREAKS_SQL = f"""
WITH d AS (
  SELECT OP_UNIQUE_CARRIER AS carrier, {_D} AS flight_date, count(*) AS flights,
         count(CASE WHEN ARR_DELAY < 15 THEN 1 END) AS on_time
  FROM flights WHERE {_COMPLETED_DATED} GROUP BY 1, 2),
b AS (SELECT carrier, flight_date,
             flight_date - CAST(row_number() OVER (PARTITION BY carrier ORDER BY flight_date) AS INTEGER) AS island
      FROM d WHERE on_time * 2 < flights),
r AS (SELECT carrier, island, count(*) AS days, min(flight_date) AS start FROM b GROUP BY 1, 2),
best AS (SELECT carrier, days, start,
                row_number() OVER (PARTITION BY carrier ORDER BY days DESC, start ASC) AS k FROM r)
SELECT c.carrier, CAST(coalesce(best.days, 0) AS INTEGER) AS longest_days, best.start AS streak_start
FROM (SELECT DISTINCT carrier FROM d) c LEFT JOIN best ON best.carrier = c.carrier AND best.k = 1
"""

WORST_DELAYS_TOP5_SQL = f"""
SELECT carrier, CAST(delay_rank AS INTEGER) AS delay_rank, flight_date, fl_num, origin_airport_id,
       dest_airport_id, arr_delay, source_file
FROM (SELECT OP_UNIQUE_CARRIER AS carrier, rank() OVER (PARTITION BY OP_UNIQUE_CARRIER ORDER BY ARR_DELAY DESC)
             AS delay_rank, {_D} AS flight_date, OP_CARRIER_FL_NUM AS fl_num,
             ORIGIN_AIRPORT_ID AS origin_airport_id, DEST_AIRPORT_ID AS dest_airport_id,
             ARR_DELAY AS arr_delay, source_file
      FROM flights WHERE {_COMPLETED_DATED}) t
WHERE delay_rank <= 5
"""

DELAY_PERCENTILES_SQL = f"""
SELECT OP_UNIQUE_CARRIER AS carrier, count(*) AS flights,
       quantile_disc(ARR_DELAY, 0.5) AS p50, quantile_disc(ARR_DELAY, 0.9) AS p90,
       quantile_disc(ARR_DELAY, 0.99) AS p99
FROM flights WHERE {COMPLETED} AND ARR_DELAY IS NOT NULL
GROUP BY 1
"""


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def daily_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per carrier for every day of the data's span, zero on days without flights."""
    return ops.daily_flight_counts(_flights(spark, tables_dir))


def cumulative_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and day: cancellations and their running total since 1 January."""
    return ops.cumulative_cancellations(_flights(spark, tables_dir))


def rolling_on_time_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and day: on-time share of completed flights over the trailing seven days."""
    return ops.rolling_on_time_7d(_flights(spark, tables_dir))


def month_over_month_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and month: mean arrival delay and its change from the previous month."""
    return ops.month_over_month_delay(_flights(spark, tables_dir))


def delay_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: the longest run of consecutive days with fewer than half the flights on time."""
    return ops.delay_streaks(_flights(spark, tables_dir))


def worst_delays_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: the completed flights with the five largest arrival delays, ties kept."""
    return ops.worst_delays_top5(_flights(spark, tables_dir))


def delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of arrival delay per carrier."""
    return ops.delay_percentiles(_flights(spark, tables_dir))

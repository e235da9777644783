"""Punctuality breakdowns by airport, route, market, state, hour, weekday and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import breakdowns as ops
from flightstats.plans.sqltext import COMPLETED, OPERATED, rnd, valid_date
from flightstats.sources.files import read_table

_OP_DELAY = f"CASE WHEN {OPERATED} THEN DEP_DELAY END"
_CANCELLED_N = "count(CASE WHEN CANCELLED = 1 THEN 1 END)"

ROUTE_DELAY_STATS_SQL = f"""
SELECT ORIGIN_AIRPORT_ID AS origin_airport_id, DEST_AIRPORT_ID AS dest_airport_id,
       count(*) AS flights, {rnd("avg(ARR_DELAY)", 2)} AS arr_delay_mean,
       {rnd("count(CASE WHEN ARR_DELAY >= 15 THEN 1 END) / NULLIF(count(ARR_DELAY), 0) * 100", 2)} AS late_pct
FROM flights
WHERE {COMPLETED} AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL
GROUP BY 1, 2
"""

AIRPORT_DEPARTURE_STATS_SQL = f"""
SELECT f.ORIGIN_AIRPORT_ID AS airport_id, a.airport_code, a.airport_name,
       count(*) AS departures,
       {rnd(f"{_CANCELLED_N} / count(*) * 100", 4)} AS cancellation_rate,
       {rnd(f"avg({_OP_DELAY})", 2)} AS dep_delay_mean
FROM flights f LEFT JOIN airports a ON a.airport_id = f.ORIGIN_AIRPORT_ID
WHERE f.ORIGIN_AIRPORT_ID IS NOT NULL
GROUP BY 1, 2, 3
"""

CITY_MARKET_DELAYS_SQL = f"""
SELECT ORIGIN_CITY_MARKET_ID AS city_market_id,
       count(DISTINCT ORIGIN_AIRPORT_ID) AS airports,
       count(*) AS departures,
       {rnd(f"{_CANCELLED_N} / count(*) * 100", 4)} AS cancellation_rate,
       {rnd(f"avg({_OP_DELAY})", 2)} AS dep_delay_mean
FROM flights WHERE ORIGIN_CITY_MARKET_ID IS NOT NULL
GROUP BY 1
"""

HOURLY_DELAY_PROFILE_SQL = f"""
SELECT dep_hour, count(*) AS flights,
       {rnd(f"{_CANCELLED_N} / count(*) * 100", 4)} AS cancellation_rate,
       {rnd(f"avg({_OP_DELAY})", 2)} AS dep_delay_mean
FROM (SELECT *, CAST(CASE WHEN CRS_DEP_TIME // 100 = 24 THEN 0 ELSE CRS_DEP_TIME // 100 END AS INTEGER) AS dep_hour
      FROM flights WHERE CRS_DEP_TIME IS NOT NULL) t
WHERE dep_hour BETWEEN 0 AND 23
GROUP BY dep_hour
"""

WEEKDAY_DELAY_PROFILE_SQL = f"""
SELECT OP_UNIQUE_CARRIER AS carrier, CAST(isodow({valid_date()}) AS INTEGER) AS weekday,
       count(*) AS flights, {rnd("avg(ARR_DELAY)", 2)} AS arr_delay_mean
FROM flights
WHERE {COMPLETED} AND OP_UNIQUE_CARRIER IS NOT NULL AND {valid_date()} IS NOT NULL
GROUP BY 1, 2
"""

DELAY_HISTOGRAM_SQL = f"""
SELECT OP_UNIQUE_CARRIER AS carrier, CAST(floor(ARR_DELAY / 15) * 15 AS INTEGER) AS bin_start, count(*) AS flights
FROM flights
WHERE {COMPLETED} AND ARR_DELAY IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL
GROUP BY 1, 2
"""

CANCELLATIONS_BY_REASON_SQL = f"""
SELECT c.year, c.month, c.cancellation_code, r.reason, c.cancelled,
       {rnd("c.cancelled / sum(c.cancelled) OVER (PARTITION BY c.year, c.month) * 100", 2)} AS share_pct
FROM (SELECT YEAR AS year, MONTH AS month, CANCELLATION_CODE AS cancellation_code, count(*) AS cancelled
      FROM flights WHERE CANCELLED = 1 AND YEAR IS NOT NULL AND MONTH IS NOT NULL
      GROUP BY 1, 2, 3) c
LEFT JOIN cancel_reasons r ON r.cancellation_code = c.cancellation_code
"""

DIVERSION_RATE_SQL = f"""
SELECT OP_UNIQUE_CARRIER AS carrier, count(*) AS operated,
       count(CASE WHEN DIVERTED = 1 THEN 1 END) AS diverted,
       {rnd("count(CASE WHEN DIVERTED = 1 THEN 1 END) / count(*) * 100", 4)} AS diversion_rate
FROM flights WHERE {OPERATED}
GROUP BY 1
"""

_CAUSES = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]
_PCTS = ["carrier_pct", "weather_pct", "nas_pct", "security_pct", "late_aircraft_pct"]
_TOTAL = " + ".join(f"t{i}" for i in range(5))

CAUSE_SHARE_SQL = (
    "SELECT carrier, late_flights, "
    + ", ".join(f"{rnd(f't{i} / NULLIF({_TOTAL}, 0) * 100', 2)} AS {p}" for i, p in enumerate(_PCTS))
    + " FROM (SELECT OP_UNIQUE_CARRIER AS carrier, count(*) AS late_flights, "
    + ", ".join(f"coalesce(sum({c}), 0.0) AS t{i}" for i, c in enumerate(_CAUSES))
    + f" FROM flights WHERE {COMPLETED} AND ARR_DELAY >= 15 GROUP BY 1) t"
)

STATE_FLOWS_SQL = f"""
SELECT ORIGIN_STATE_ABR AS origin_state, DEST_STATE_ABR AS dest_state, count(*) AS flights,
       {rnd("avg(DISTANCE)", 1)} AS distance_mean
FROM flights WHERE ORIGIN_STATE_ABR IS NOT NULL AND DEST_STATE_ABR IS NOT NULL
GROUP BY 1, 2
"""

DISRUPTION_DAYS_SQL = f"""
SELECT flight_date, state, departures, cancelled, weather,
       {rnd("cancelled / departures * 100", 2)} AS cancellation_rate
FROM (SELECT {valid_date()} AS flight_date, ORIGIN_STATE_ABR AS state, count(*) AS departures,
             {_CANCELLED_N} AS cancelled,
             count(CASE WHEN CANCELLED = 1 AND CANCELLATION_CODE = 'B' THEN 1 END) AS weather
      FROM flights WHERE {valid_date()} IS NOT NULL AND ORIGIN_STATE_ABR IS NOT NULL
      GROUP BY 1, 2) g
WHERE departures >= 20 AND cancelled * 5 >= departures
"""

ON_TIME_RATE_SQL = f"""
SELECT YEAR AS year, MONTH AS month, OP_UNIQUE_CARRIER AS carrier, count(*) AS completed,
       count(CASE WHEN ARR_DELAY < 15 THEN 1 END) AS on_time,
       {rnd("count(CASE WHEN ARR_DELAY < 15 THEN 1 END) / count(*) * 100", 2)} AS on_time_rate
FROM flights
WHERE {COMPLETED} AND YEAR IS NOT NULL AND MONTH IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL
      AND ARR_DELAY IS NOT NULL
GROUP BY 1, 2, 3
"""

AIRPORT_MARKET_SHARE_SQL = f"""
SELECT airport_id, carrier, departures,
       {rnd("departures / sum(departures) OVER (PARTITION BY airport_id) * 100", 2)} AS share_pct
FROM (SELECT ORIGIN_AIRPORT_ID AS airport_id, OP_UNIQUE_CARRIER AS carrier, count(*) AS departures
      FROM flights WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL
      GROUP BY 1, 2) g
"""

ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT ORIGIN_AIRPORT_ID AS origin_airport_id, DEST_AIRPORT_ID AS dest_airport_id,
       count(DISTINCT DISTANCE) AS distances, min(DISTANCE) AS min_distance, max(DISTANCE) AS max_distance,
       count(*) AS flights
FROM flights
WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL AND DISTANCE IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT DISTANCE) >= 2
"""

FLIGHT_NUMBER_RELIABILITY_SQL = f"""
SELECT OP_UNIQUE_CARRIER AS carrier, OP_CARRIER_FL_NUM AS fl_num, count(*) AS flights,
       {rnd("count(CASE WHEN ARR_DELAY < 15 THEN 1 END) / count(*) * 100", 2)} AS on_time_pct,
       max(ARR_DELAY) AS arr_delay_max
FROM flights
WHERE {COMPLETED} AND ARR_DELAY IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL
      AND OP_CARRIER_FL_NUM IS NOT NULL AND {valid_date()} IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 30
"""


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def route_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin-destination pair: completed flights, mean arrival delay, share 15+ minutes late."""
    return ops.route_delay_stats(_flights(spark, tables_dir))


def airport_departure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport with code and name: departures, cancellation rate, mean departure delay."""
    return ops.airport_departure_stats(_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def city_market_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure punctuality per origin city market."""
    return ops.city_market_delays(_flights(spark, tables_dir))


def hourly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay and cancellation rate by scheduled departure hour."""
    return ops.hourly_delay_profile(_flights(spark, tables_dir))


def weekday_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay of completed flights by carrier and day of week."""
    return ops.weekday_delay_profile(_flights(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed flights per carrier in 15-minute arrival-delay bins."""
    return ops.delay_histogram(_flights(spark, tables_dir))


def cancellations_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per year, month and reason, with the reason text and monthly share."""
    return ops.cancellations_by_reason(_flights(spark, tables_dir), read_table(spark, tables_dir, "cancel_reasons"))


def diversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diverted flights as a share of operated flights per carrier."""
    return ops.diversion_rate(_flights(spark, tables_dir))


def cause_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delay cause's share of all cause minutes per carrier over late completed flights."""
    return ops.cause_share(_flights(spark, tables_dir))


def state_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and mean distance between origin and destination states."""
    return ops.state_flows(_flights(spark, tables_dir))


def disruption_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a state's origin airports cancelled a fifth or more of 20+ departures."""
    return ops.disruption_days(_flights(spark, tables_dir))


def on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of completed flights under 15 minutes late per year, month and carrier."""
    return ops.on_time_rate(_flights(spark, tables_dir))


def airport_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of departures at each origin airport."""
    return ops.airport_market_share(_flights(spark, tables_dir))


def route_distance_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport pairs whose flights report more than one distance."""
    return ops.route_distance_conflicts(_flights(spark, tables_dir))


def flight_number_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time share of each carrier flight number with 30+ completed flights."""
    return ops.flight_number_reliability(_flights(spark, tables_dir))

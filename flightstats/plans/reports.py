"""Departure and cancellation reports read from a folder of tables.

Each ``name(spark, tables_dir)`` reads ``flights`` (and lookups where needed)
from ``tables_dir`` and returns the report as a lazy DataFrame.  The
``*_SQL`` constants state the same result in plain SQL over tables of the same
names; the tests run them with DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import reports as ops
from flightstats.plans.sqltext import OPERATED, rnd
from flightstats.sources.files import read_table

_OP_DELAY = f"CASE WHEN {OPERATED} THEN DEP_DELAY END"

MONTHLY_REPORT_SQL = f"""
SELECT MONTH AS month, OP_UNIQUE_CARRIER AS airline,
       {rnd(f"avg({_OP_DELAY})", 2)} AS dep_delay_mean,
       min({_OP_DELAY}) AS dep_delay_min,
       max({_OP_DELAY}) AS dep_delay_max,
       {rnd("sum(CANCELLED) / count(*) * 100", 4)} AS cancellation_rate
FROM flights
WHERE OP_UNIQUE_CARRIER IN ('AA', 'DL') AND MONTH IS NOT NULL
GROUP BY MONTH, OP_UNIQUE_CARRIER
HAVING count(CASE WHEN {OPERATED} THEN 1 END) > 0
ORDER BY month, airline
"""

MONTHLY_REPORT_ALL_CARRIERS_SQL = f"""
SELECT MONTH AS month, OP_UNIQUE_CARRIER AS airline,
       {rnd(f"avg({_OP_DELAY})", 2)} AS dep_delay_mean,
       min({_OP_DELAY}) AS dep_delay_min,
       max({_OP_DELAY}) AS dep_delay_max,
       {rnd("sum(CANCELLED) / count(*) * 100", 4)} AS cancellation_rate
FROM flights
WHERE OP_UNIQUE_CARRIER IS NOT NULL AND MONTH IS NOT NULL
GROUP BY MONTH, OP_UNIQUE_CARRIER
HAVING count(CASE WHEN {OPERATED} THEN 1 END) > 0
"""

MONTHLY_REPORT_BY_YEAR_SQL = f"""
SELECT YEAR AS year, MONTH AS month, OP_UNIQUE_CARRIER AS airline,
       count(*) AS flights,
       count(CASE WHEN CANCELLED = 1 THEN 1 END) AS cancelled,
       {rnd(f"avg({_OP_DELAY})", 2)} AS dep_delay_mean,
       min({_OP_DELAY}) AS dep_delay_min,
       max({_OP_DELAY}) AS dep_delay_max,
       {rnd("count(CASE WHEN CANCELLED = 1 THEN 1 END) / count(*) * 100", 4)} AS cancellation_rate
FROM flights
WHERE YEAR IS NOT NULL AND MONTH IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL
GROUP BY YEAR, MONTH, OP_UNIQUE_CARRIER
"""

CANCELLATION_RATES_SQL = f"""
SELECT YEAR AS year, MONTH AS month, OP_UNIQUE_CARRIER AS carrier,
       count(*) AS flights,
       count(CASE WHEN CANCELLED = 1 THEN 1 END) AS cancelled,
       {rnd("count(CASE WHEN CANCELLED = 1 THEN 1 END) / count(*) * 100", 4)} AS cancellation_rate
FROM flights
WHERE YEAR IS NOT NULL AND MONTH IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL
GROUP BY YEAR, MONTH, OP_UNIQUE_CARRIER
"""

MONTHLY_REPORT_ROLLUP_SQL = f"""
SELECT CASE GROUPING(MONTH, OP_UNIQUE_CARRIER) WHEN 0 THEN 'carrier' WHEN 1 THEN 'month' ELSE 'total' END
           AS grouping_level,
       MONTH AS month, OP_UNIQUE_CARRIER AS airline,
       {rnd(f"avg({_OP_DELAY})", 2)} AS dep_delay_mean,
       min({_OP_DELAY}) AS dep_delay_min,
       max({_OP_DELAY}) AS dep_delay_max,
       {rnd("sum(CANCELLED) / count(*) * 100", 4)} AS cancellation_rate
FROM flights
WHERE OP_UNIQUE_CARRIER IN ('AA', 'DL') AND MONTH IS NOT NULL
GROUP BY ROLLUP (MONTH, OP_UNIQUE_CARRIER)
"""


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AA and DL per month: mean, min and max departure delay and cancellation rate."""
    return ops.monthly_report(_flights(spark, tables_dir))


def monthly_report_all_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report for every carrier."""
    return ops.monthly_report_all_carriers(_flights(spark, tables_dir))


def monthly_report_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report per carrier with years kept apart, fully cancelled groups included."""
    return ops.monthly_report_by_year(_flights(spark, tables_dir))


def cancellation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation rate per year, month and carrier."""
    return ops.cancellation_rates(_flights(spark, tables_dir))


def monthly_report_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AA and DL monthly report with month subtotals and a grand total."""
    return ops.monthly_report_rollup(_flights(spark, tables_dir))

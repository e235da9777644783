"""The building blocks of the two headline reports, each applied to the whole flight table.

The monthly report is ``for_carriers -> operated_flights -> departure_stats``
joined with ``cancellation_rate`` (``join_metrics``), renamed and sorted; the
carrier ranking is ``completed_flights -> fill_causes -> arrival_stats`` with
``cause_means``, ``with_min_flights`` and ``top_carriers``.  Each step is
exposed here on its own so it can be run, inspected and checked separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import month_label as month_label_col
from flightstats.functions import rounded_percent as rounded_percent_col
from flightstats.operators import metrics, prepare
from flightstats.operators import ranking as rank_ops
from flightstats.operators.reports import MONTHLY_COLUMNS
from flightstats.plans.sqltext import COMPLETED, OPERATED, rnd
from flightstats.schema import ANALYSIS_COLUMNS, CAUSE_COLUMNS
from flightstats.sources.files import read_table

_AA_DL = "OP_UNIQUE_CARRIER IN ('AA', 'DL')"

ANALYSIS_COLUMNS_SQL = f"SELECT {', '.join(ANALYSIS_COLUMNS)} FROM flights"
FOR_CARRIERS_SQL = f"SELECT * FROM flights WHERE {_AA_DL}"
OPERATED_FLIGHTS_SQL = f"SELECT * FROM flights WHERE {OPERATED}"
COMPLETED_FLIGHTS_SQL = f"SELECT * FROM flights WHERE {COMPLETED}"
FILL_CAUSES_SQL = "SELECT * REPLACE (" + ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in CAUSE_COLUMNS) + ") FROM flights"
FLIGHT_COUNT_SQL = "SELECT count(*) AS num_flights FROM flights"
DEPARTURE_STATS_SQL = f"""
SELECT MONTH, OP_UNIQUE_CARRIER, {rnd("avg(DEP_DELAY)", 2)} AS dep_delay_mean,
       min(DEP_DELAY) AS dep_delay_min, max(DEP_DELAY) AS dep_delay_max
FROM flights WHERE {_AA_DL} AND {OPERATED} GROUP BY 1, 2
"""
CANCELLATION_RATE_SQL = f"""
SELECT MONTH, OP_UNIQUE_CARRIER, {rnd("sum(CANCELLED) / count(*) * 100", 4)} AS cancellation_rate
FROM flights WHERE {_AA_DL} GROUP BY 1, 2
"""
JOIN_METRICS_SQL = f"""
SELECT d.MONTH, d.OP_UNIQUE_CARRIER, d.dep_delay_mean, d.dep_delay_min, d.dep_delay_max, c.cancellation_rate
FROM ({DEPARTURE_STATS_SQL}) d JOIN ({CANCELLATION_RATE_SQL}) c
  ON d.MONTH = c.MONTH AND d.OP_UNIQUE_CARRIER = c.OP_UNIQUE_CARRIER
"""
ARRIVAL_STATS_SQL = f"""
SELECT OP_UNIQUE_CARRIER, count(*) AS num_flights, {rnd("avg(ARR_DELAY)", 2)} AS arrdelay_mean
FROM flights WHERE {COMPLETED} GROUP BY 1
"""
CAUSE_MEANS_SQL = (
    "SELECT OP_UNIQUE_CARRIER, "
    + ", ".join(f"{rnd(f'avg(coalesce({c}, 0.0))', 2)} AS {c.lower()}_mean" for c in CAUSE_COLUMNS)
    + f" FROM flights WHERE {COMPLETED} GROUP BY 1"
)
WITH_MIN_FLIGHTS_SQL = f"SELECT * FROM ({ARRIVAL_STATS_SQL}) a WHERE num_flights >= 500"
TOP_CARRIERS_SQL = f"""
SELECT * FROM ({ARRIVAL_STATS_SQL}) a
ORDER BY arrdelay_mean DESC NULLS LAST, OP_UNIQUE_CARRIER ASC NULLS FIRST LIMIT 10
"""
REPORT_COLUMNS_SQL = f"""
SELECT MONTH AS month, OP_UNIQUE_CARRIER AS airline, dep_delay_mean, dep_delay_min, dep_delay_max, cancellation_rate
FROM ({JOIN_METRICS_SQL}) j
"""
SORT_REPORT_SQL = REPORT_COLUMNS_SQL + " ORDER BY month, airline"
ROUNDED_PERCENT_SQL = f"""
SELECT OP_UNIQUE_CARRIER AS carrier,
       {rnd("count(CASE WHEN CANCELLED = 1 THEN 1 END) / count(*) * 100", 4)} AS cancelled_pct
FROM flights GROUP BY 1
"""
MONTH_LABEL_SQL = """
SELECT DISTINCT MONTH AS month,
       CASE WHEN MONTH BETWEEN 1 AND 12
            THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][MONTH] END AS month_label
FROM flights
"""


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def analysis_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working columns of every flight row."""
    return prepare.analysis_columns(_flights(spark, tables_dir))


def for_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of carriers AA and DL, codes matched exactly."""
    return prepare.for_carriers(_flights(spark, tables_dir))


def operated_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with CANCELLED = 0 (diverted flights included)."""
    return prepare.operated_flights(_flights(spark, tables_dir))


def completed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with CANCELLED = 0 and DIVERTED = 0."""
    return prepare.completed_flights(_flights(spark, tables_dir))


def fill_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with NULL cause minutes read as 0."""
    return prepare.fill_causes(_flights(spark, tables_dir))


def flight_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of stored flight rows."""
    return metrics.flight_count(_flights(spark, tables_dir))


def _aa_dl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.for_carriers(_flights(spark, tables_dir))


def departure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure-delay mean, min and max of operated AA and DL flights per (MONTH, carrier)."""
    return metrics.departure_stats(prepare.operated_flights(_aa_dl(spark, tables_dir)))


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation rate of AA and DL rows per (MONTH, carrier)."""
    return metrics.cancellation_rate(_aa_dl(spark, tables_dir))


def join_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report in its two-aggregate form: departure stats joined with the rate."""
    base = _aa_dl(spark, tables_dir)
    return metrics.join_metrics(metrics.departure_stats(prepare.operated_flights(base)), metrics.cancellation_rate(base))


def arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed flights and mean arrival delay per carrier."""
    return metrics.arrival_stats(prepare.completed_flights(_flights(spark, tables_dir)))


def cause_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes per cause of completed flights per carrier, NULL read as 0."""
    return metrics.cause_means(prepare.completed_flights(_flights(spark, tables_dir)))


def with_min_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers' arrival statistics kept when they have at least 500 completed flights."""
    return prepare.with_min_flights(arrival_stats(spark, tables_dir))


def top_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten carriers with the highest rounded mean arrival delay, no threshold."""
    stats = arrival_stats(spark, tables_dir).withColumnRenamed("OP_UNIQUE_CARRIER", "carrier")
    return rank_ops.top_carriers(stats).withColumnRenamed("carrier", "OP_UNIQUE_CARRIER")


def report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined monthly metrics under the report's column names."""
    return prepare.report_columns(join_metrics(spark, tables_dir), MONTHLY_COLUMNS)


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The renamed monthly metrics ordered by month, then airline."""
    return rank_ops.sort_report(report_columns(spark, tables_dir))


def rounded_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cancelled rows per carrier, as a rounded percentage."""
    flights = _flights(spark, tables_dir)
    return flights.groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier")).agg(
        rounded_percent_col(F.count(F.when(F.col("CANCELLED") == 1, 1)), F.count(F.lit(1)), 4).alias("cancelled_pct")
    )


def month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month number present with its chart label."""
    months = _flights(spark, tables_dir).select(F.col("MONTH").alias("month")).distinct()
    return months.select("month", month_label_col("month").alias("month_label"))

"""Reports as they stood on past dates, drawn from a written history of all delivered flight versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import history as ops
from flightstats.plans.sqltext import rnd
from flightstats.sources.files import read_table
from flightstats.sources.scratch import scratch_path

MONTHLY_REPORT_AS_OF_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM flights),
dates AS (SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS as_of FROM flights),
seen AS (SELECT as_of, v.* FROM dates JOIN v ON CAST(landed_at AT TIME ZONE 'UTC' AS DATE) <= as_of),
valid AS (
  SELECT * FROM seen
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY as_of, YEAR, MONTH, DAY_OF_MONTH, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID))
SELECT as_of, MONTH AS month, OP_UNIQUE_CARRIER AS airline, {rnd("avg(DEP_DELAY) FILTER (CANCELLED = 0)", 2)} AS dep_delay_mean,
       min(DEP_DELAY) FILTER (CANCELLED = 0) AS dep_delay_min, max(DEP_DELAY) FILTER (CANCELLED = 0) AS dep_delay_max,
       {rnd("sum(CANCELLED) / count(*) * 100", 4)} AS cancellation_rate
FROM valid WHERE OP_UNIQUE_CARRIER IN ('AA', 'DL') AND MONTH IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (CANCELLED = 0) > 0
"""


def monthly_report_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = scratch_path(spark, "flight-history")
    ops.write_history(read_table(spark, sf_dir, "flights"), path)
    return ops.monthly_report_as_of(ops.read_history(spark, path))

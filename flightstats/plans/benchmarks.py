"""Benchmark timing statistics read from the ``run_log`` table of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import runlog as ops
from flightstats.sources.scratch import scratch_path
from flightstats.plans.sqltext import rnd
from flightstats.schema import RUN_STAGES
from flightstats.sources.files import read_table, write_report

_MEASURED = """
measured AS (
  SELECT run_id, config, query, attempt, stage, seconds,
         CAST(dense_rank() OVER (PARTITION BY run_id, query ORDER BY attempt) - 1 AS INTEGER) AS iteration
  FROM (SELECT DISTINCT run_id, config, query, attempt, stage, seconds, logged_at FROM run_log) d
  QUALIFY iteration >= 1)
"""

DROP_WARMUP_SQL = f"WITH {_MEASURED} SELECT run_id, query, iteration, stage, seconds FROM measured"

RUN_TOTALS_SQL = f"""
WITH {_MEASURED}
SELECT run_id, query, iteration, stage, seconds FROM measured
UNION ALL
SELECT run_id, query, iteration, 'end_to_end', sum(seconds) FROM measured GROUP BY run_id, query, iteration
"""

RUN_TABLE_SQL = f"""
WITH {_MEASURED}
SELECT run_id, query, iteration,
       {", ".join(f"max(CASE WHEN stage = '{s}' THEN seconds END) AS {s}" for s in RUN_STAGES)},
       sum(seconds) AS end_to_end
FROM measured GROUP BY run_id, query, iteration
"""

STAGE_SUMMARY_SQL = f"""
WITH {_MEASURED},
totals AS (
  SELECT run_id, query, iteration, stage, seconds FROM measured
  UNION ALL
  SELECT run_id, query, iteration, 'end_to_end', sum(seconds) FROM measured GROUP BY run_id, query, iteration)
SELECT run_id, query, stage, count(seconds) AS runs, avg(seconds) AS mean_s,
       CASE WHEN count(seconds) = 1 THEN 0.0 ELSE stddev_samp(seconds) END AS std_s,
       min(seconds) AS min_s, max(seconds) AS max_s
FROM totals GROUP BY run_id, query, stage
"""

_COMPLETE = f"""
{_MEASURED},
att AS (
  SELECT run_id, config, query, iteration,
         {", ".join(f"max(CASE WHEN stage = '{s}' THEN seconds END) AS {s}" for s in RUN_STAGES)}
  FROM measured GROUP BY run_id, config, query, iteration),
complete AS (
  SELECT *, {" + ".join(RUN_STAGES)} AS end_to_end FROM att
  WHERE {" AND ".join(f"{s} IS NOT NULL" for s in RUN_STAGES)})
"""

CONFIG_OVERHEAD_SQL = f"""
WITH {_COMPLETE}
SELECT query, count(*) AS attempts,
       avg(CASE WHEN config = 'local' THEN end_to_end END) AS local_mean_s,
       avg(CASE WHEN config = 'cluster' THEN end_to_end END) AS cluster_mean_s,
       {rnd("avg(CASE WHEN config = 'cluster' THEN end_to_end END) / avg(CASE WHEN config = 'local' THEN end_to_end END)", 2)}
           AS overhead
FROM complete GROUP BY query
"""

STAGE_SHARE_SQL = f"""
WITH {_COMPLETE},
sums AS (SELECT config, query, {", ".join(f"sum({s}) AS {s}" for s in RUN_STAGES)}, sum(end_to_end) AS all_s
         FROM complete GROUP BY config, query)
""" + "\nUNION ALL\n".join(
    f"SELECT config, query, '{s}' AS stage, {s} AS total_s, {rnd(f'{s} / all_s * 100', 2)} AS share_pct FROM sums"
    for s in RUN_STAGES
)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")


def drop_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark stage rows without each job's warm-up attempt, numbered by iteration."""
    return ops.measured_stages(_log(spark, tables_dir))


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured stage rows plus an end_to_end row per attempt."""
    return ops.run_totals(_log(spark, tables_dir))


def run_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measured attempt, one column per stage."""
    return ops.run_table(_log(spark, tables_dir))


def stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample std, min and max seconds per job and stage after the warm-up.

    The per-attempt run table is written alongside as one headed CSV, the form
    the benchmark keeps its raw runs in.
    """
    log = _log(spark, tables_dir)
    write_report(ops.run_table(log), scratch_path(spark, "run-table"), ("run_id", "query", "iteration"))
    return ops.stage_summary(log)


def config_overhead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster-to-local slowdown of each report job over complete measured attempts."""
    return ops.config_overhead(_log(spark, tables_dir))


def stage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of end-to-end time spent in each stage per configuration and query."""
    return ops.stage_share(_log(spark, tables_dir))

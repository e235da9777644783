"""Statistics over benchmark stage timings.

A run log holds one row per timed stage of one attempt of a report job:
``run_id, config, query, attempt, stage, seconds, logged_at``.  A job is one
(run_id, query).  Exact repeated rows count once; each job's first attempt is a
warm-up and is dropped, the rest are numbered from 1 as ``iteration``.

The only window runs over distinct (job, attempt) pairs, one row per attempt,
and every aggregate is keyed by job or by (config, query) with map-side
combining; nothing gathers a job's logged rows or the whole log into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightstats.functions import rounded_percent
from flightstats.schema import RUN_STAGES

JOB = ("run_id", "query")
LOG_COLUMNS = ["run_id", "config", "query", "attempt", "stage", "seconds", "logged_at"]


def drop_warmup(log: DataFrame, warmup: int = 1) -> DataFrame:
    """Distinct stage rows of measured attempts, numbered from 1 per job as ``iteration``.

    Attempts are numbered on the table of distinct (job, attempt) pairs, so the
    window holds one row per attempt whatever the number of logged rows, and
    the numbers are joined back to the distinct log rows.  Keeps ``config``.
    """
    rows = log.select(*LOG_COLUMNS).distinct()
    order = F.dense_rank().over(Window.partitionBy(*JOB).orderBy("attempt"))
    numbered = (
        rows.select(*JOB, "attempt")
        .distinct()
        .withColumn("iteration", (order - warmup).cast("int"))
        .filter(F.col("iteration") >= 1)
    )
    return rows.join(numbered, [*JOB, "attempt"]).select(
        "run_id", "config", "query", "iteration", "attempt", "stage", "seconds"
    )


def measured_stages(log: DataFrame, warmup: int = 1) -> DataFrame:
    """``drop_warmup`` in its report columns: run_id, query, iteration, stage, seconds."""
    return drop_warmup(log, warmup).select("run_id", "query", "iteration", "stage", "seconds")


def run_totals(log: DataFrame, warmup: int = 1) -> DataFrame:
    """Measured stage rows plus an ``end_to_end`` row per attempt: the sum of its stage seconds."""
    stages = measured_stages(log, warmup)
    totals = stages.groupBy("run_id", "query", "iteration").agg(F.sum("seconds").alias("seconds"))
    totals = totals.select("run_id", "query", "iteration", F.lit("end_to_end").alias("stage"), "seconds")
    return stages.unionByName(totals)


def run_table(log: DataFrame, stages: Sequence[str] = RUN_STAGES, warmup: int = 1) -> DataFrame:
    """One row per measured attempt with one column per stage and ``end_to_end``."""
    return measured_stages(log, warmup).groupBy("run_id", "query", "iteration").agg(
        *[F.max(F.when(F.col("stage") == s, F.col("seconds"))).alias(s) for s in stages],
        F.sum("seconds").alias("end_to_end"),
    )


def stage_summary(log: DataFrame, warmup: int = 1) -> DataFrame:
    """Per job and stage (end_to_end included): runs, mean, sample std (0.0 for one run), min, max."""
    runs = F.count("seconds")
    return (
        run_totals(log, warmup)
        .groupBy("run_id", "query", "stage")
        .agg(
            runs.alias("runs"),
            F.avg("seconds").alias("mean_s"),
            F.when(runs == 1, F.lit(0.0)).otherwise(F.stddev_samp("seconds")).alias("std_s"),
            F.min("seconds").alias("min_s"),
            F.max("seconds").alias("max_s"),
        )
    )


def complete_attempts(log: DataFrame, stages: Sequence[str] = RUN_STAGES, warmup: int = 1) -> DataFrame:
    """Measured attempts that have every stage with non-NULL seconds, one row per attempt."""
    per_attempt = drop_warmup(log, warmup).groupBy("run_id", "config", "query", "iteration").agg(
        *[F.max(F.when(F.col("stage") == s, F.col("seconds"))).alias(s) for s in stages]
    )
    complete = F.lit(True)
    for s in stages:
        complete = complete & F.col(s).isNotNull()
    total = sum((F.col(s) for s in stages[1:]), F.col(stages[0]))
    return per_attempt.filter(complete).withColumn("end_to_end", total)


def config_overhead(log: DataFrame, warmup: int = 1) -> DataFrame:
    """Per query: mean end-to-end seconds of complete attempts on the cluster over that locally."""
    attempts = complete_attempts(log, warmup=warmup)
    per_query = attempts.groupBy("query").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg(F.when(F.col("config") == "local", F.col("end_to_end"))).alias("local_mean_s"),
        F.avg(F.when(F.col("config") == "cluster", F.col("end_to_end"))).alias("cluster_mean_s"),
    )
    return per_query.withColumn(
        "overhead", F.round(F.try_divide(F.col("cluster_mean_s"), F.col("local_mean_s")), 2)
    )


def stage_share(log: DataFrame, stages: Sequence[str] = RUN_STAGES, warmup: int = 1) -> DataFrame:
    """Per (config, query, stage): summed seconds over complete attempts and share of their total."""
    attempts = complete_attempts(log, stages, warmup)
    sums = attempts.groupBy("config", "query").agg(
        *[F.sum(s).alias(s) for s in stages], F.sum("end_to_end").alias("all_s")
    )
    entries = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("total_s")) for s in stages])
    return sums.select("config", "query", "all_s", F.inline(entries)).select(
        "config", "query", "stage", "total_s", rounded_percent("total_s", "all_s", 2).alias("share_pct")
    )

"""Command-line jobs: read flight records from a path, write a report as one headed CSV.

    python -m flightstats.plans.jobs monthly-report --input PATH --output DIR
    python -m flightstats.plans.jobs carrier-ranking --input PATH --output DIR
    python -m flightstats.plans.jobs ingest --landing PATH --store DIR --staging DIR
    python -m flightstats.plans.jobs stage-summary --input PATH --output DIR

``--input`` is a file, folder or glob of the stored Parquet table, or of
delivery CSVs with ``--format csv``.  The caller's cluster settings apply: the
jobs create (or join) a session and set nothing on it.
"""

from __future__ import annotations

import argparse
import sys
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators.deliveries import refresh_monthly_report
from flightstats.operators.ranking import carrier_ranking, worst_first
from flightstats.operators.reports import monthly_report
from flightstats.operators.runlog import run_table, stage_summary
from flightstats.sources.files import read_flights, write_report
from flightstats.sources.store import REPORTS, finish_loads, ingest_landing, note, read_store, touched_partitions, unfinished


def read_input(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Flight records from a stored Parquet table (file, folder or glob) or from delivery CSVs."""
    if fmt == "csv":
        return read_flights(spark, path)
    return spark.read.parquet(path)


def run_monthly_report(
    spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet", carriers: Sequence[str] = ("AA", "DL")
) -> None:
    """Write the monthly report of ``carriers`` as one headed CSV, ordered by month and airline."""
    report = monthly_report(read_input(spark, input_path, fmt), carriers, ordered=False)
    write_report(report, output_path, ("month", "airline"))


def run_carrier_ranking(
    spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet", min_flights: int = 500, top_n: int = 10
) -> None:
    """Write the carrier ranking as one headed CSV, worst mean arrival delay first."""
    ranking = carrier_ranking(read_input(spark, input_path, fmt), min_flights, top_n)
    write_report(ranking, output_path, worst_first())


def run_stage_summary(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the per-attempt run table and the stage summary of a run log as headed CSVs."""
    log = spark.read.parquet(input_path)
    write_report(run_table(log), f"{output_path.rstrip('/')}/runs", ("run_id", "query", "iteration"))
    write_report(stage_summary(log), f"{output_path.rstrip('/')}/summary", ("run_id", "query", "stage"))


def refresh_report_after_ingest(
    spark: SparkSession, lines: DataFrame, store_path: str, report_path: str, staging_root: str
) -> None:
    """Ingest ``lines`` into the store and rewrite only the affected months of the stored report.

    The affected report months are the MONTH values of the partitions the load
    touches, taken from the store before it changes and noted there: if the job
    stops after the ingest, the next refresh takes these months in as well.  The
    updated report is staged before it replaces the old one.
    """
    root = f"{staging_root.rstrip('/')}/refresh-{uuid.uuid4().hex}"
    finish_loads(spark, store_path)
    touched = touched_partitions(read_store(spark, store_path), lines)
    open_jobs = unfinished(spark, store_path, REPORTS)
    note(spark, store_path, REPORTS, root, None, touched, False)
    changed = touched + [tuple(part) for job in open_jobs for part in job["partitions"]]
    months = sorted({month for _, month in changed if month is not None})  # at most twelve numbers
    ingest_landing(spark, lines, store_path, root, partitions=touched)
    updated = refresh_monthly_report(spark.read.parquet(report_path), read_store(spark, store_path), months)
    updated.write.parquet(f"{root}/report")
    spark.read.parquet(f"{root}/report").write.mode("overwrite").parquet(report_path)
    for job in [root, *(job["job"] for job in open_jobs)]:
        note(spark, store_path, REPORTS, job, None, [], True)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightstats")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("monthly-report", "carrier-ranking"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True, help="Parquet table of landing lines")
    p.add_argument("--store", required=True)
    p.add_argument("--staging", required=True)
    p.add_argument("--rejected")
    p = sub.add_parser("stage-summary")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"flightstats-{args.job}").getOrCreate()
    if args.job == "monthly-report":
        run_monthly_report(spark, args.input, args.output, args.format)
    elif args.job == "carrier-ranking":
        run_carrier_ranking(spark, args.input, args.output, args.format)
    elif args.job == "ingest":
        ingest_landing(spark, spark.read.parquet(args.landing), args.store, args.staging, args.rejected)
        read_store(spark, args.store).printSchema()
    else:
        run_stage_summary(spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

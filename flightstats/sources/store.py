"""The stored flight table: Parquet partitioned by YEAR and MONTH.

Loads into the store rewrite only the partitions they touch.  New contents of
those partitions are first staged in a work folder under the caller's staging
root (on a cluster, a shared folder such as one under ``spark.checkpoint.dir``)
and then swapped in with a dynamic partition overwrite, so the store is never
read and overwritten by the same job.  A load notes its staged rows in the store
before it swaps them in; if it stops in between, the next load finishes it first.
So running the same load again, also after a failure, leaves the same store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import file_month, null_safe_key_equal
from flightstats.schema import NATURAL_KEY, STORED_COLUMNS, STORED_SCHEMA
from flightstats.sources.files import read_flights
from flightstats.sources.landing import accepted_months, accepted_records, header_check

PARTITION_COLUMNS = ["YEAR", "MONTH"]


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored table with its columns in delivery order (partition columns restored in place)."""
    return spark.read.schema(STORED_SCHEMA).parquet(store_path).select(*STORED_COLUMNS)


def store_exists(spark: SparkSession, store_path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(store_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _work_folder(staging_root: str, label: str) -> str:
    """A new, uniquely named folder under ``staging_root`` for one call's intermediate data."""
    return f"{staging_root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a work folder this module created in the same call (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def by_month(df: DataFrame) -> DataFrame:
    """Rows dealt by month, large months split: the number of files follows the data, not tasks times months."""
    return df.hint("rebalance", *PARTITION_COLUMNS)


def write_store(df: DataFrame, store_path: str) -> None:
    """Write a whole flight table as the store, replacing it."""
    by_month(df.select(*STORED_COLUMNS)).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(store_path)


def _partition_path(store_path: str, year, month) -> str:
    def value(v):
        return DEFAULT_PARTITION if v is None else str(v)

    return f"{store_path.rstrip('/')}/YEAR={value(year)}/MONTH={value(month)}"


DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

#: Notes on jobs that change the store in several steps, kept in folders that scans of the store ignore.
LOADS, REPORTS = "_loads", "_reports"
NOTE_SCHEMA = "job string, staged string, partitions array<struct<YEAR: int, MONTH: int>>, done boolean"


def note(spark: SparkSession, store_path: str, kind: str, job: str, staged: str | None, partitions: list[tuple], done: bool) -> None:
    """Note that a job begins its last step, or that it is done."""
    row = spark.createDataFrame([(job, staged, partitions, done)], NOTE_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{store_path.rstrip('/')}/{kind}")


def unfinished(spark: SparkSession, store_path: str, kind: str) -> list:
    """Jobs noted as begun and not as done (``job``, ``staged``, ``partitions``)."""
    path = f"{store_path.rstrip('/')}/{kind}"
    if not store_exists(spark, path):
        return []
    jobs = spark.read.schema(NOTE_SCHEMA).parquet(path).groupBy("job")
    found = jobs.agg(F.max("done").alias("done"), F.max("staged").alias("staged"), F.max("partitions").alias("partitions"))
    return found.filter(~F.col("done")).collect()


def finish_loads(spark: SparkSession, store_path: str) -> None:
    """Swap in the staged rows of a load that stopped before it was done."""
    for load in unfinished(spark, store_path, LOADS):
        _swap_in(spark, load["staged"], store_path, load["partitions"])
        note(spark, store_path, LOADS, load["job"], None, [], True)


def delivery_headers(spark: SparkSession, src: str) -> DataFrame:
    """The first line of every ``*.csv`` file in ``src``, as landing lines with the file's ``path`` beside them.

    Only the start of each file is read, one short line per delivery file.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{src.rstrip('/')}/*.csv")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        try:
            rows.append((path.toString(), path.getName(), 1, reader.readLine() or "", status.getModificationTime()))
        finally:
            reader.close()
    headers = spark.createDataFrame(rows, "path string, source_file string, line_no int, line string, modified long")
    return headers.withColumn("landed_at", F.timestamp_millis("modified")).drop("modified")


def load_delivery_folder(spark: SparkSession, src: str, store_path: str, rejected_path: str | None = None) -> DataFrame:
    """Replace the store with the ``*.csv`` delivery files in ``src``; a rerun gives the same table.

    Headers are checked by the rules of the landing zone, so one that ends with a
    comma is fine.  A file with other columns, or with reordered ones, is set
    aside: none of its rows are loaded, and the returned table (also written to
    ``rejected_path`` when given) tells what is wrong with its header.  If no file
    can be loaded, the store stays as it is and a ``ValueError`` is raised.  Each row
    keeps the name of its file and the file's modification time as its landing time.
    """
    headers = delivery_headers(spark, src)
    checks = header_check(headers)
    rejected = checks.filter(~F.col("accepted")).drop("landed_at")
    if rejected_path:
        rejected.write.mode("overwrite").parquet(rejected_path)
    paths = [row.path for row in headers.join(checks.filter("accepted"), "source_file", "left_semi").select("path").collect()]
    if not paths:
        raise ValueError(f"no delivery file with the expected header in {src}")
    rows = read_flights(spark, paths).select(
        "*",
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    write_store(rows, store_path)
    return rejected


def replace_partitions(
    spark: SparkSession,
    new_rows: DataFrame,
    store_path: str,
    staging_root: str,
    touched: list[tuple] | None = None,
) -> None:
    """Replace store partitions with exactly the rows of ``new_rows``.

    ``new_rows`` must hold the complete new contents of every partition it
    touches.  It is staged first, in a new folder under ``staging_root``,
    because it is usually derived from the store itself; that folder is
    removed afterwards.  Partitions listed in ``touched`` as (YEAR, MONTH)
    pairs that receive no row are overwritten with an empty file, so rows that
    left them do not linger.
    """
    staging_path = _work_folder(staging_root, "rows")
    new_rows.select(*STORED_COLUMNS).write.parquet(staging_path)
    note(spark, store_path, LOADS, staging_path, staging_path, touched or [], False)
    _swap_in(spark, staging_path, store_path, touched or [])
    note(spark, store_path, LOADS, staging_path, None, [], True)
    _delete_own(spark, staging_path)


def _swap_in(spark: SparkSession, staging_path: str, store_path: str, touched: list[tuple]) -> None:
    """Overwrite the partitions of the staged rows, and empty the touched ones that have none; repeatable."""
    staged = spark.read.schema(STORED_SCHEMA).parquet(staging_path).select(*STORED_COLUMNS)
    (
        by_month(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(store_path)
    )
    if touched:
        written = {(r["YEAR"], r["MONTH"]) for r in staged.select(*PARTITION_COLUMNS).distinct().collect()}
        empty = staged.drop(*PARTITION_COLUMNS).limit(0)
        for year, month in touched:
            if (year, month) not in written:
                empty.write.mode("overwrite").parquet(_partition_path(store_path, year, month))


def partition_predicate(partitions: list[tuple]) -> Column:
    """A static filter selecting the (YEAR, MONTH) partitions listed; NULL matches NULL.

    Being a predicate on partition columns only, it prunes the store's files at planning time.
    """
    cond = F.lit(False)
    for year, month in partitions:
        cond = cond | (F.col("YEAR").eqNullSafe(F.lit(year)) & F.col("MONTH").eqNullSafe(F.lit(month)))
    return cond


def delivered_month_predicate(months: list[str]) -> Column:
    """Rows whose delivery file belongs to one of ``months`` (``YYYYMM`` prefixes, pushed to Parquet)."""
    cond = F.lit(False)
    for m in months:
        cond = cond | F.col("source_file").startswith(m)
    return cond


def ingest_flights(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored table after a landing ingest, as a lazy DataFrame.

    Every stored row whose delivery file belongs to a month delivered by an
    accepted landing file is replaced by the records of the accepted files;
    rows of other months stay.  Repeated lines and repeated rows stay.
    """
    months = F.broadcast(accepted_months(lines))  # one row per delivered month
    kept = stored.join(months, file_month(stored["source_file"]) == months["file_month"], "left_anti")
    return kept.select(*STORED_COLUMNS).unionByName(accepted_records(lines))


def touched_partitions(stored: DataFrame, lines: DataFrame) -> list[tuple]:
    """(YEAR, MONTH) partitions holding rows of delivered months, or receiving new records.

    Both lists are short -- bounded by the months in the store -- and are
    collected.  Finding the partitions that hold rows of a delivered month
    reads only the partition columns and ``source_file``, filtered by the
    months' file-name prefixes.
    """
    months = sorted(r[0] for r in accepted_months(lines).collect())
    leaving = stored.filter(delivered_month_predicate(months)).select(*PARTITION_COLUMNS)
    arriving = accepted_records(lines).select(*PARTITION_COLUMNS)
    return [(r["YEAR"], r["MONTH"]) for r in leaving.unionByName(arriving).distinct().collect()]


def ingest_landing(
    spark: SparkSession, lines: DataFrame, store_path: str, staging_root: str, rejected_path: str | None = None,
    partitions: list[tuple] | None = None,
) -> DataFrame:
    """Load accepted landing files into the store, replacing every month they deliver.

    Only the touched partitions are read and rewritten.  Returns the header
    check of the rejected files (and writes it to ``rejected_path`` when
    given); none of their lines are loaded.  Running the same landing files
    again leaves the same stored table.  ``partitions`` are the touched ones if
    the caller has found them already.
    """
    checks = header_check(lines)
    rejected = checks.filter(~F.col("accepted")).drop("landed_at")
    if rejected_path:
        rejected.write.mode("overwrite").parquet(rejected_path)
    if not store_exists(spark, store_path):
        write_store(accepted_records(lines), store_path)
        return rejected
    finish_loads(spark, store_path)
    stored = read_store(spark, store_path)
    parts = touched_partitions(stored, lines) if partitions is None else partitions
    if not parts:
        return rejected
    new_rows = ingest_flights(stored.filter(partition_predicate(parts)), lines)
    replace_partitions(spark, new_rows, store_path, staging_root, parts)
    return rejected


def upsert_by_flight(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge accepted landing records into the stored rows by flight natural key.

    Stored rows whose key (NULL matching NULL) appears among the landing records
    are replaced by the distinct landing records; stored flights absent from the
    landing stay; new keys are inserted.
    """
    records = accepted_records(lines).distinct()
    keys = records.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(NATURAL_KEY)]).distinct()
    cond = null_safe_key_equal([stored[k] for k in NATURAL_KEY], [keys[f"_k{i}"] for i in range(len(NATURAL_KEY))])
    kept = stored.join(keys, cond, "left_anti")
    return kept.select(*STORED_COLUMNS).unionByName(records)


def upsert_landing(spark: SparkSession, lines: DataFrame, store_path: str, staging_root: str) -> DataFrame:
    """Upsert accepted landing records into the store, rewriting only the partitions of their keys.

    Returns the rejected files' header check.
    """
    rejected = header_check(lines).filter(~F.col("accepted")).drop("landed_at")
    if not store_exists(spark, store_path):
        write_store(accepted_records(lines).distinct(), store_path)
        return rejected
    finish_loads(spark, store_path)
    stored = read_store(spark, store_path)
    # A replaced flight has the landing record's YEAR and MONTH: only those partitions change.
    parts = [(r["YEAR"], r["MONTH"]) for r in accepted_records(lines).select(*PARTITION_COLUMNS).distinct().collect()]
    if not parts:
        return rejected
    merged = upsert_by_flight(stored.filter(partition_predicate(parts)), lines)
    replace_partitions(spark, merged, store_path, staging_root)
    return rejected

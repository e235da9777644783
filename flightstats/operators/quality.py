"""Audits of the stored flight records: repeats, per-file manifests, NULL profiles,
rule checks and references to the lookup tables.

Per-file audits are one aggregate keyed by ``source_file``; row-level findings
are filters producing one row per finding.  Lookups are joined to the distinct
codes or to the flight rows through Spark's size-checked join selection
(lookups are small dimension tables, so they are broadcast, and the flight rows
never shuffle for them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightstats.functions import clock_minutes, count_where, file_month, flight_date, trim_code
from flightstats.schema import CAUSE_COLUMNS, DELIVERY_COLUMNS, STORED_COLUMNS

def key_output() -> list[Column]:
    """The natural key of a flight under its report names."""
    return [
        F.col("YEAR").alias("year"),
        F.col("MONTH").alias("month"),
        F.col("DAY_OF_MONTH").alias("day_of_month"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("OP_CARRIER_FL_NUM").alias("fl_num"),
        F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
    ]


def dedupe_flights(df: DataFrame) -> DataFrame:
    """One row per distinct stored row over all columns (NULL equal to NULL)."""
    return df.select(*STORED_COLUMNS).distinct()


def duplicate_report(df: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct rows, and rows that repeat another row."""
    per_row = df.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("source_file")
        .agg(F.sum("copies").alias("num_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated", F.col("num_rows") - F.col("distinct_rows"))
    )


def file_manifest(df: DataFrame) -> DataFrame:
    """Per delivery file: month, landing time, rows, flight dates covered, rows of another month."""
    month_no = file_month().try_cast("int")
    other = F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull() & ((F.col("YEAR") * 100 + F.col("MONTH")) != month_no)
    d = flight_date()
    return df.groupBy("source_file").agg(
        F.first(file_month()).alias("file_month"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("num_rows"),
        F.min(d).alias("first_flight"),
        F.max(d).alias("last_flight"),
        count_where(other).alias("other_month_rows"),
    )


def partition_listing(df: DataFrame) -> DataFrame:
    """Per (YEAR, MONTH), NULL month its own group: rows, distinct files and last landing time."""
    per_file = df.groupBy("YEAR", "MONTH", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("landed_at")
    )
    return per_file.groupBy(F.col("YEAR").alias("year"), F.col("MONTH").alias("month")).agg(
        F.sum("n").alias("num_rows"),
        F.count("source_file").alias("num_files"),
        F.max("landed_at").alias("last_landed_at"),
    )


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per delivery file and column: total rows and rows where the column is NULL (NaN is a value).

    One aggregate pass counts every column's NULLs; the per-file result is then
    unpivoted to one row per column, zero counts included.
    """
    columns = list(columns or DELIVERY_COLUMNS)
    wide = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[count_where(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_rows")) for i, c in enumerate(columns)]
    )
    return wide.select("source_file", "total_rows", F.inline(entries)).select(
        "source_file", "column_name", "total_rows", "null_rows"
    )


def cause_sum_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose five cause minutes, all present, do not add up to ``ARR_DELAY``."""
    total = sum((F.col(c) for c in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))
    present = F.col("ARR_DELAY").isNotNull()
    for c in CAUSE_COLUMNS:
        present = present & F.col(c).isNotNull()
    return df.filter(present & ~(total == F.col("ARR_DELAY"))).select(
        *key_output(),
        F.col("ARR_DELAY").alias("arr_delay"),
        total.alias("cause_sum"),
        "source_file",
    )


def _flag_issues() -> list[tuple[str, Column]]:
    cancelled, diverted = F.col("CANCELLED"), F.col("DIVERTED")
    code, arr = F.col("CANCELLATION_CODE"), F.col("ARR_DELAY")
    any_cause = F.lit(False)
    for c in CAUSE_COLUMNS:
        any_cause = any_cause | F.col(c).isNotNull()
    return [
        ("cancelled_null", cancelled.isNull()),
        (
            "flag_out_of_range",
            (cancelled.isNotNull() & ~cancelled.isin(0, 1)) | (diverted.isNotNull() & ~diverted.isin(0, 1)),
        ),
        ("code_without_cancel", code.isNotNull() & (cancelled == 0)),
        ("cancel_without_code", (cancelled == 1) & code.isNull()),
        ("cancelled_with_arrival", (cancelled == 1) & arr.isNotNull()),
        ("diverted_with_arrival", (diverted == 1) & arr.isNotNull()),
        ("causes_when_not_late", any_cause & (arr.isNull() | (arr < 15))),
    ]


def flag_consistency(df: DataFrame) -> DataFrame:
    """Per delivery file and broken rule, the number of rows breaking it (only non-zero counts)."""
    issues = _flag_issues()
    wide = df.groupBy("source_file").agg(*[count_where(cond).alias(f"i_{i}") for i, (_, cond) in enumerate(issues)])
    entries = F.array(
        *[F.struct(F.lit(name).alias("issue"), F.col(f"i_{i}").alias("num_rows")) for i, (name, _) in enumerate(issues)]
    )
    return wide.select("source_file", F.inline(entries)).filter(F.col("num_rows") > 0)


def clock_consistency(df: DataFrame) -> DataFrame:
    """Rows whose departure or arrival delay disagrees with their scheduled and actual clock times.

    A check fails when ``actual - scheduled - delay`` (in minutes) is not a
    multiple of 1440; one output row per failing row and check.
    """

    def check(name: str, sched: str, actual: str, delay: str) -> Column:
        present = F.col(sched).isNotNull() & F.col(actual).isNotNull() & F.col(delay).isNotNull()
        gap = clock_minutes(actual) - clock_minutes(sched) - F.col(delay)
        fails = present & ~((gap % 1440) == 0)
        return F.struct(
            fails.alias("fails"),
            F.lit(name).alias("check_name"),
            F.col(sched).cast("int").alias("scheduled"),
            F.col(actual).cast("double").alias("actual"),
            F.col(delay).cast("double").alias("delay"),
        )

    checks = F.array(
        check("departure", "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY"),
        check("arrival", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY"),
    )
    failing = F.filter(checks, lambda c: c["fails"])
    return (
        df.select(*key_output(), "source_file", failing.alias("failing"))
        .filter(F.size("failing") > 0)
        .select("year", "month", "day_of_month", "carrier", "fl_num", "origin_airport_id", "source_file",
                F.inline("failing"))
        .drop("fails")
    )


def referential_check(df: DataFrame, airports: DataFrame, carriers: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per delivery file: rows with a missing airport, an unknown airport, carrier or cancellation code."""
    # Lookup tables: one row per airport, carrier or cancellation code -- dimension
    # tables whose size does not grow with the flights -- broadcast to the flight rows.
    known_airport = F.broadcast(airports.select(F.col("airport_id").alias("k_airport")).distinct())
    known_carrier = F.broadcast(carriers.select(F.col("carrier_code").alias("k_carrier")).distinct())
    known_code = F.broadcast(reasons.select(F.col("cancellation_code").alias("k_code")).distinct())
    o = known_airport.select(F.col("k_airport").alias("k_origin"))
    d = known_airport.select(F.col("k_airport").alias("k_dest"))
    tagged = (
        df.select("source_file", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "OP_UNIQUE_CARRIER", "CANCELLATION_CODE")
        .join(o, F.col("ORIGIN_AIRPORT_ID") == F.col("k_origin"), "left")
        .join(d, F.col("DEST_AIRPORT_ID") == F.col("k_dest"), "left")
        .join(known_carrier, F.col("OP_UNIQUE_CARRIER") == F.col("k_carrier"), "left")
        .join(known_code, F.col("CANCELLATION_CODE") == F.col("k_code"), "left")
    )
    unknown_airport = (F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("k_origin").isNull()) | (
        F.col("DEST_AIRPORT_ID").isNotNull() & F.col("k_dest").isNull()
    )
    return tagged.groupBy("source_file").agg(
        count_where(F.col("ORIGIN_AIRPORT_ID").isNull() | F.col("DEST_AIRPORT_ID").isNull()).alias("null_airport"),
        count_where(unknown_airport).alias("unknown_airport"),
        count_where(F.col("OP_UNIQUE_CARRIER").isNotNull() & F.col("k_carrier").isNull()).alias("unknown_carrier"),
        count_where(F.col("CANCELLATION_CODE").isNotNull() & F.col("k_code").isNull()).alias("unknown_code"),
    )


def carrier_code_variants(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier codes as written that match a known code only after trimming and upper-casing.

    Flight rows are first reduced to (code as written, rows); only those distinct
    codes meet the lookup.
    """
    codes = (
        df.filter(F.col("OP_UNIQUE_CARRIER").isNotNull())
        .groupBy(F.col("OP_UNIQUE_CARRIER").alias("code_as_written"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )
    known = carriers.select("carrier_code").distinct()
    inexact = codes.join(known, codes["code_as_written"] == known["carrier_code"], "left_anti")
    return inexact.join(known, trim_code(inexact["code_as_written"]) == known["carrier_code"], "inner").select(
        "code_as_written", "carrier_code", "num_rows"
    )

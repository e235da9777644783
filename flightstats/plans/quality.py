"""Audits and version tracking of the stored flight records, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import quality as ops
from flightstats.operators import versions
from flightstats.plans.sqltext import valid_date
from flightstats.schema import CAUSE_COLUMNS, DELIVERY_COLUMNS, STORED_COLUMNS
from flightstats.sources.files import read_table
from flightstats.sources.scratch import scratch_path
from flightstats.sources.store import read_store

_ALL = ", ".join(STORED_COLUMNS)
_KEY = "YEAR, MONTH, DAY_OF_MONTH, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN_AIRPORT_ID"
_KEY_OUT = (
    "YEAR AS year, MONTH AS month, DAY_OF_MONTH AS day_of_month, OP_UNIQUE_CARRIER AS carrier, "
    "OP_CARRIER_FL_NUM AS fl_num, ORIGIN_AIRPORT_ID AS origin_airport_id"
)

DEDUPE_FLIGHTS_SQL = f"SELECT DISTINCT {_ALL} FROM flights"

DUPLICATE_REPORT_SQL = f"""
SELECT source_file, sum(copies)::BIGINT AS num_rows, count(*) AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS repeated
FROM (SELECT {_ALL}, count(*) AS copies FROM flights GROUP BY ALL) g
GROUP BY source_file
"""

FILE_MANIFEST_SQL = f"""
SELECT source_file, substr(source_file, 1, 6) AS file_month, max(landed_at) AS landed_at, count(*) AS num_rows,
       min({valid_date()}) AS first_flight, max({valid_date()}) AS last_flight,
       count(CASE WHEN YEAR IS NOT NULL AND MONTH IS NOT NULL
                   AND YEAR * 100 + MONTH <> TRY_CAST(substr(source_file, 1, 6) AS INTEGER) THEN 1 END)
           AS other_month_rows
FROM flights GROUP BY source_file
"""

PARTITION_LISTING_SQL = """
SELECT YEAR AS year, MONTH AS month, count(*) AS num_rows, count(DISTINCT source_file) AS num_files,
       max(landed_at) AS last_landed_at
FROM flights GROUP BY YEAR, MONTH
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_rows "
    f"FROM flights GROUP BY source_file"
    for c in DELIVERY_COLUMNS
)

_CAUSE_TOTAL = " + ".join(CAUSE_COLUMNS)
CAUSE_SUM_MISMATCHES_SQL = f"""
SELECT {_KEY_OUT}, ARR_DELAY AS arr_delay, {_CAUSE_TOTAL} AS cause_sum, source_file
FROM flights
WHERE ARR_DELAY IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in CAUSE_COLUMNS)}
  AND {_CAUSE_TOTAL} <> ARR_DELAY
"""

_ISSUES = [
    ("cancelled_null", "CANCELLED IS NULL"),
    (
        "flag_out_of_range",
        "(CANCELLED IS NOT NULL AND CANCELLED NOT IN (0, 1)) OR (DIVERTED IS NOT NULL AND DIVERTED NOT IN (0, 1))",
    ),
    ("code_without_cancel", "CANCELLATION_CODE IS NOT NULL AND CANCELLED = 0"),
    ("cancel_without_code", "CANCELLED = 1 AND CANCELLATION_CODE IS NULL"),
    ("cancelled_with_arrival", "CANCELLED = 1 AND ARR_DELAY IS NOT NULL"),
    ("diverted_with_arrival", "DIVERTED = 1 AND ARR_DELAY IS NOT NULL"),
    (
        "causes_when_not_late",
        "(" + " OR ".join(f"{c} IS NOT NULL" for c in CAUSE_COLUMNS) + ") AND (ARR_DELAY IS NULL OR ARR_DELAY < 15)",
    ),
]
FLAG_CONSISTENCY_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{name}' AS issue, count(*) AS num_rows FROM flights WHERE {cond} GROUP BY source_file"
    for name, cond in _ISSUES
)


def _mins(t: str) -> str:
    return f"(trunc({t} / 100) * 60 + ({t} - trunc({t} / 100) * 100))"


CLOCK_CONSISTENCY_SQL = "\nUNION ALL\n".join(
    f"SELECT {_KEY_OUT}, source_file, '{name}' AS check_name, CAST({s} AS INTEGER) AS scheduled, "
    f"CAST({a} AS DOUBLE) AS actual, CAST({d} AS DOUBLE) AS delay FROM flights "
    f"WHERE {s} IS NOT NULL AND {a} IS NOT NULL AND {d} IS NOT NULL "
    f"AND NOT (({_mins(a)} - {_mins(s)} - {d}) % 1440 = 0)"
    for name, s, a, d in [
        ("departure", "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY"),
        ("arrival", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY"),
    ]
)

REFERENTIAL_CHECK_SQL = """
SELECT f.source_file,
       count(CASE WHEN f.ORIGIN_AIRPORT_ID IS NULL OR f.DEST_AIRPORT_ID IS NULL THEN 1 END) AS null_airport,
       count(CASE WHEN (f.ORIGIN_AIRPORT_ID IS NOT NULL AND o.airport_id IS NULL)
                    OR (f.DEST_AIRPORT_ID IS NOT NULL AND d.airport_id IS NULL) THEN 1 END) AS unknown_airport,
       count(CASE WHEN f.OP_UNIQUE_CARRIER IS NOT NULL AND c.carrier_code IS NULL THEN 1 END) AS unknown_carrier,
       count(CASE WHEN f.CANCELLATION_CODE IS NOT NULL AND r.cancellation_code IS NULL THEN 1 END) AS unknown_code
FROM flights f
LEFT JOIN airports o ON o.airport_id = f.ORIGIN_AIRPORT_ID
LEFT JOIN airports d ON d.airport_id = f.DEST_AIRPORT_ID
LEFT JOIN carriers c ON c.carrier_code = f.OP_UNIQUE_CARRIER
LEFT JOIN cancel_reasons r ON r.cancellation_code = f.CANCELLATION_CODE
GROUP BY f.source_file
"""

CARRIER_CODE_VARIANTS_SQL = """
SELECT g.code_as_written, c.carrier_code, g.num_rows
FROM (SELECT OP_UNIQUE_CARRIER AS code_as_written, count(*) AS num_rows FROM flights
      WHERE OP_UNIQUE_CARRIER IS NOT NULL GROUP BY 1) g
JOIN carriers c ON c.carrier_code = upper(trim(g.code_as_written, ' ' || chr(9) || chr(160)))
WHERE g.code_as_written NOT IN (SELECT carrier_code FROM carriers)
"""

LATEST_FLIGHT_VERSIONS_SQL = f"""
SELECT DISTINCT {_ALL} FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY {_KEY}) AS newest FROM flights) t
WHERE landed_at = newest
"""

REVISION_CHANGES_SQL = f"""
WITH r AS (
  SELECT DISTINCT {_ALL}, min(landed_at) OVER (PARTITION BY {_KEY}) AS f_at,
         max(landed_at) OVER (PARTITION BY {_KEY}) AS l_at
  FROM flights
  WHERE {" AND ".join(f"{k} IS NOT NULL" for k in _KEY.split(", "))})
SELECT {_KEY_OUT}, min(f_at) AS first_landed_at, max(l_at) AS last_landed_at,
       max(CASE WHEN landed_at = f_at THEN ARR_DELAY END) AS arr_delay_first,
       max(CASE WHEN landed_at = l_at THEN ARR_DELAY END) AS arr_delay_last,
       max(CASE WHEN landed_at = f_at THEN CANCELLED END) AS cancelled_first,
       max(CASE WHEN landed_at = l_at THEN CANCELLED END) AS cancelled_last
FROM r GROUP BY {_KEY}
HAVING min(f_at) < max(l_at)
   AND count(CASE WHEN landed_at = f_at THEN 1 END) = 1
   AND count(CASE WHEN landed_at = l_at THEN 1 END) = 1
"""


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def dedupe_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored flight records with exact repeated rows removed."""
    return ops.dedupe_flights(_flights(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: how many stored rows repeat another row."""
    return ops.duplicate_report(_flights(spark, tables_dir))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: rows, landing time, dates covered and rows of another month."""
    return ops.file_manifest(_flights(spark, tables_dir))


def partition_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table by year and month with row and file counts."""
    return ops.partition_listing(_flights(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per delivery file and column."""
    return ops.null_profile(_flights(spark, tables_dir))


def cause_sum_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose five cause minutes do not add up to the arrival delay."""
    return ops.cause_sum_mismatches(_flights(spark, tables_dir))


def flag_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, rows breaking the rules tying cancellation, diversion, arrival and causes."""
    return ops.flag_consistency(_flights(spark, tables_dir))


def clock_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose delay disagrees with their scheduled and actual clock times."""
    return ops.clock_consistency(_flights(spark, tables_dir))


def referential_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, rows with a missing or unknown airport, carrier or cancellation code."""
    return ops.referential_check(
        _flights(spark, tables_dir),
        read_table(spark, tables_dir, "airports"),
        read_table(spark, tables_dir, "carriers"),
        read_table(spark, tables_dir, "cancel_reasons"),
    )


def carrier_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes that match a known carrier only after trimming and upper-casing."""
    return ops.carrier_code_variants(_flights(spark, tables_dir), read_table(spark, tables_dir, "carriers"))


def write_latest_versions(flights: DataFrame, out_path: str) -> None:
    """Write the current-version table (latest delivered version of each flight), partitioned like the store.

    The versions come dealt by flight date, so there are no more files than dates.
    """
    versions.latest_flight_versions(versions.by_day(flights)).write.mode("overwrite").partitionBy("YEAR", "MONTH").parquet(out_path)


def latest_flight_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each flight by natural key, as written to the current-version table."""
    out = scratch_path(spark, "current-versions")
    write_latest_versions(_flights(spark, tables_dir), out)
    return read_store(spark, out)


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest arrival delay and cancellation of flights delivered more than once."""
    return versions.revision_changes(_flights(spark, tables_dir))

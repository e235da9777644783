"""Landing-zone queries read from a folder of tables: header checks, parsing, quarantine,
the table after an ingest or upsert, comparison with the store and the incremental report.

The write paths that apply these results to a stored table live in
``flightstats.sources.store`` and ``flightstats.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators.deliveries import affected_report_months, landing_vs_store_diff as diff_op
from flightstats.operators.deliveries import refresh_monthly_report
from flightstats.operators.reports import monthly_report_all_carriers
from flightstats.plans.reports import MONTHLY_REPORT_ALL_CARRIERS_SQL
from flightstats.sources.scratch import scratch_path
from flightstats.schema import DELIVERY_FIELDS, STORED_COLUMNS
from flightstats.sources.files import read_table
from flightstats.sources.landing import bad_lines, header_check, parse_records
from flightstats.sources.store import ingest_flights as ingest_op
from flightstats.sources.store import upsert_by_flight as upsert_op

_EXPECTED = "[" + ", ".join(f"'{n}'" for n, _ in DELIVERY_FIELDS) + "]"
_UNQUOTE = "regexp_replace({x}, '^\"(.*)\"$', '\\1')"
_NOCR = "regexp_replace({x}, chr(13) || '$', '')"

_HEADER_CTE = f"""
hdr_parts AS (
  SELECT DISTINCT source_file, line, landed_at,
         string_split({_NOCR.format(x="regexp_replace(line, '^' || chr(65279), '')")}, ',') AS parts
  FROM landing_lines WHERE line_no = 1),
hdr AS (
  SELECT source_file, line AS header, landed_at,
         list_transform(CASE WHEN len(parts) > 0 AND parts[len(parts)] = '' THEN parts[1:len(parts) - 1]
                             ELSE parts END, lambda x: {_UNQUOTE.format(x="x")}) AS names
  FROM hdr_parts)
"""

LANDING_HEADER_CHECK_SQL = f"""
WITH {_HEADER_CTE}
SELECT source_file, header, CAST(len(names) AS INTEGER) AS fields, names = {_EXPECTED} AS accepted,
       CASE WHEN names = {_EXPECTED} THEN NULL ELSE
         {_EXPECTED}[list_filter(range(1, 28), lambda i: i > len(names) OR names[i] <> {_EXPECTED}[i])[1]] END
         AS first_mismatch
FROM hdr
"""


def _typed(i: int, name: str, dtype) -> str:
    u = f"NULLIF({_UNQUOTE.format(x=f'f[{i + 1}]')}, '')"
    t = dtype.simpleString()
    if t == "int":
        return f"CASE WHEN regexp_matches({u}, '^[+-]?[0-9]+$') THEN TRY_CAST({u} AS INTEGER) END AS {name}"
    if t == "double":
        return (
            f"CASE WHEN regexp_matches({u}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') OR {u} = 'NaN' "
            f"THEN TRY_CAST({u} AS DOUBLE) END AS {name}"
        )
    return f"{u} AS {name}"


_RECORDS_CTE = f"""
rec_lines AS (
  SELECT source_file, line_no, landed_at, string_split({_NOCR.format(x="line")}, ',') AS f
  FROM landing_lines WHERE line_no > 1 AND {_NOCR.format(x="line")} <> ''),
rec AS (
  SELECT {", ".join(_typed(i, n, t) for i, (n, t) in enumerate(DELIVERY_FIELDS))}, source_file, line_no, landed_at
  FROM rec_lines)
"""

PARSE_FLIGHT_CSV_SQL = f"""
WITH {_RECORDS_CTE}
SELECT {", ".join(n for n, _ in DELIVERY_FIELDS)}, source_file, line_no FROM rec
"""

_ACCEPTED_CTE = f"""
{_HEADER_CTE},
{_RECORDS_CTE},
acc AS (SELECT source_file, substr(source_file, 1, 6) AS file_month FROM hdr WHERE names = {_EXPECTED}),
new_rows AS (SELECT {", ".join(STORED_COLUMNS)} FROM rec WHERE source_file IN (SELECT source_file FROM acc))
"""

_AFTER_INGEST_CTE = f"""
{_ACCEPTED_CTE},
after_ingest AS (
  SELECT {", ".join(STORED_COLUMNS)} FROM flights
  WHERE substr(source_file, 1, 6) NOT IN (SELECT file_month FROM acc)
  UNION ALL
  SELECT * FROM new_rows)
"""

INGEST_FLIGHTS_SQL = f"WITH {_AFTER_INGEST_CTE} SELECT * FROM after_ingest"

_KEY = ["YEAR", "MONTH", "DAY_OF_MONTH", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID"]

UPSERT_LANDING_BY_FLIGHT_SQL = f"""
WITH {_ACCEPTED_CTE}
SELECT {", ".join(STORED_COLUMNS)} FROM flights s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE {" AND ".join(f"n.{k} IS NOT DISTINCT FROM s.{k}" for k in _KEY)})
UNION ALL
SELECT DISTINCT * FROM new_rows
"""

_DCOLS = ", ".join(n for n, _ in DELIVERY_FIELDS)
LANDING_VS_STORE_DIFF_SQL = f"""
WITH {_ACCEPTED_CTE},
sides AS (
  SELECT substr(source_file, 1, 6) AS file_month, {_DCOLS}, 1 AS s, 0 AS l FROM flights
  UNION ALL
  SELECT substr(source_file, 1, 6) AS file_month, {_DCOLS}, 0 AS s, 1 AS l FROM new_rows),
r AS (SELECT file_month, {_DCOLS}, max(s) AS s, max(l) AS l FROM sides GROUP BY ALL),
k AS (SELECT file_month, {", ".join(_KEY)}, max(s) AS s, max(l) AS l, max(CASE WHEN s <> l THEN 1 ELSE 0 END) AS d
      FROM r GROUP BY ALL)
SELECT file_month,
       count(CASE WHEN s = 1 AND l = 0 THEN 1 END) AS only_stored,
       count(CASE WHEN s = 0 AND l = 1 THEN 1 END) AS only_landing,
       count(CASE WHEN s = 1 AND l = 1 AND d = 1 THEN 1 END) AS changed,
       count(CASE WHEN s = 1 AND l = 1 AND d = 0 THEN 1 END) AS unchanged
FROM k GROUP BY file_month
HAVING max(s) = 1 AND max(l) = 1
"""

INCREMENTAL_MONTHLY_REPORT_SQL = f"WITH {_AFTER_INGEST_CTE} " + MONTHLY_REPORT_ALL_CARRIERS_SQL.replace(
    "FROM flights", "FROM after_ingest"
)


def _bad_value(i: int, name: str, dtype) -> str:
    u = _UNQUOTE.format(x=f"f[{i + 1}]")
    t = dtype.simpleString()
    if t == "int":
        return f"WHEN {u} <> '' AND NOT regexp_matches({u}, '^[+-]?[0-9]+$') THEN '{name}'"
    if t == "double":
        return f"WHEN {u} <> '' AND NOT regexp_matches({u}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN '{name}'"
    return ""


QUARANTINE_BAD_LINES_SQL = f"""
WITH h AS (SELECT DISTINCT source_file, ends_with({_NOCR.format(x="line")}, ',') AS tc
           FROM landing_lines WHERE line_no = 1),
d AS (SELECT l.source_file, l.line_no, l.line, string_split({_NOCR.format(x="l.line")}, ',') AS f0,
             coalesce(h.tc, false) AS tc
      FROM landing_lines l LEFT JOIN h ON h.source_file = l.source_file
      WHERE l.line_no > 1 AND {_NOCR.format(x="l.line")} <> ''),
e AS (SELECT source_file, line_no, line, CASE WHEN tc THEN f0[1:len(f0) - 1] ELSE f0 END AS f FROM d),
c AS (SELECT source_file, line_no, line, len(f) AS n,
             CASE {" ".join(x for x in (_bad_value(i, n, t) for i, (n, t) in enumerate(DELIVERY_FIELDS)) if x)} END AS bad
      FROM e)
SELECT source_file, line_no, CASE WHEN n <> 27 THEN 'field_count' ELSE 'bad_value' END AS reason,
       CASE WHEN n <> 27 THEN NULL ELSE bad END AS bad_column, line
FROM c WHERE n <> 27 OR bad IS NOT NULL
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: its header, field count, whether it may be loaded, first mismatch."""
    return header_check(_lines(spark, tables_dir)).drop("landed_at")


def parse_flight_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing record bound to the 27 columns by position, headers not consulted."""
    return parse_records(_lines(spark, tables_dir)).drop("landed_at")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed landing lines with the reason, as written to the quarantine table."""
    out = scratch_path(spark, "quarantine")
    bad_lines(_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table as a landing ingest leaves it: delivered months replaced.

    The load itself (header validation, staged partition replacement, rejected
    files set aside) is ``flightstats.sources.store.ingest_landing``.
    """
    return ingest_op(read_table(spark, tables_dir, "flights"), _lines(spark, tables_dir))


def upsert_landing_by_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table as an upsert of the accepted landing records by flight key leaves it.

    The write path is ``flightstats.sources.store.upsert_landing``.
    """
    return upsert_op(read_table(spark, tables_dir, "flights"), _lines(spark, tables_dir))


def landing_vs_store_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per re-delivered month: flights dropped, added, changed and unchanged against the store."""
    return diff_op(read_table(spark, tables_dir, "flights"), _lines(spark, tables_dir))


def incremental_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-carrier monthly report after a landing ingest, recomputing only affected months.

    Report rows of months whose flights the ingest neither removes nor adds are
    kept from the report as it stood; the affected months are recomputed from
    the table after the ingest.  The job that does this against a stored report
    and store is ``flightstats.plans.jobs.refresh_report_after_ingest``.
    """
    flights = read_table(spark, tables_dir, "flights")
    lines = _lines(spark, tables_dir)
    return refresh_monthly_report(
        monthly_report_all_carriers(flights), ingest_op(flights, lines), affected_report_months(flights, lines)
    )

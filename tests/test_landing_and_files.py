"""Landing-line parsing, header checks, quarantine, CSV files, reports on disk and the store."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from flightstats.schema import DELIVERY_COLUMNS, MONTHLY_REPORT_SCHEMA, STORED_COLUMNS
from flightstats.sources import files, store

from helpers import assert_same_rows

HEADER = ",".join(DELIVERY_COLUMNS)
T0 = dt.datetime(2025, 12, 1, 8, 0, 0)


def _record(year=2025, month=11, day=3, carrier="AA", dep="5.00", arr="-3.00", extra=""):
    fields = [str(year), str(month), str(day), carrier, "100", "10001", "30001", "TX", "10002", "30002", "CA",
              "0620", "625.00", dep, "0900", "857.00", arr, "0.00", "", "0.00", "157.00", "1000.00",
              "", "", "", "", ""]
    return ",".join(fields) + extra


def _lines(spark, files_and_lines):
    rows = []
    for k, (name, lines) in enumerate(files_and_lines):
        for i, text in enumerate(lines):
            rows.append((name, i + 1, text, T0 + dt.timedelta(days=k)))
    return spark.createDataFrame(rows, "source_file string, line_no int, line string, landed_at timestamp")


@pytest.fixture(scope="module")
def delivery(spark):
    # Made-up delivery files exercising every header and line decoration.
    quoted = ",".join(f'"{c}"' for c in DELIVERY_COLUMNS) + ","
    swapped = HEADER.replace("DEP_DELAY", "TMP").replace("ARR_DELAY", "DEP_DELAY").replace("TMP", "ARR_DELAY")
    return _lines(
        spark,
        [
            ("202511_T_ONTIME_REPORTING_000.csv", ["﻿" + HEADER + "\r", _record() + "\r", "", "\r", _record(carrier='"DL"')]),
            ("202511_T_ONTIME_REPORTING_001.csv", [quoted, _record(extra=","), _record(dep="oops", extra=",")]),
            ("202512_T_ONTIME_REPORTING_000.csv", [swapped, _record(month=12)]),
            ("202512_T_ONTIME_REPORTING_001.csv", [HEADER, "2025,12,1,AA", _record(dep="NaN") + ",x" * 3,
                                                   _record(month="12.00"), _record(arr="N/A")]),
        ],
    )


def _write_csv(path, header, rows):
    with open(path, "w") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(r + "\n")


def test_read_flights_csv_cases(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    _write_csv(os.path.join(folder, "202501_T_ONTIME_REPORTING.csv"), HEADER, [_record(month=1), _record(month="0005")])
    _write_csv(os.path.join(folder, "202502_T_ONTIME_REPORTING.csv"), HEADER, [_record(month=2), _record(month=2)])
    by_dir = files.read_flights(spark, folder)
    by_glob = files.read_flights(spark, os.path.join(folder, "*.csv"))
    assert by_dir.count() == by_glob.count() == 4  # the repeated row is kept
    assert sorted(r[0] for r in by_dir.select("MONTH").collect()) == [1, 2, 2, 5]


def test_read_flights_permissive_fields(spark, scratch):
    path = os.path.join(scratch, "odd.csv")
    # Made-up delivery lines: a decimal in an int column, text and NaN in double columns,
    # a short line and a line with extra fields.
    _write_csv(path, HEADER, [_record(month="1.00"), _record(dep="oops", arr="NaN"), "2025,3,1,AA", _record() + ",x,y"])
    rows = files.read_flights(spark, path).collect()
    assert len(rows) == 4
    assert rows[0]["MONTH"] is None and rows[0]["OP_UNIQUE_CARRIER"] == "AA"
    assert rows[1]["DEP_DELAY"] is None and rows[1]["ARR_DELAY"] != rows[1]["ARR_DELAY"]
    assert rows[2]["MONTH"] == 3 and rows[2]["OP_CARRIER_FL_NUM"] is None
    assert rows[3]["LATE_AIRCRAFT_DELAY"] is None and rows[3]["DEP_DELAY"] == 5.0


def test_read_flights_checks_header_on_request(spark, scratch):
    swapped = HEADER.replace("DEP_DELAY", "TMP").replace("ARR_DELAY", "DEP_DELAY").replace("TMP", "ARR_DELAY")
    path = os.path.join(scratch, "swapped.csv")
    _write_csv(path, swapped, [_record()])
    assert files.read_flights(spark, path).first()["DEP_DELAY"] == 5.0
    with pytest.raises(Exception):
        files.read_flights(spark, path, check_header=True).collect()


def test_report_round_trip_and_missing_parts(spark, scratch):
    report = spark.createDataFrame(
        [(2, "DL", None, None, None, 0.0005), (1, "AA", 1.5, -2.0, 30.0, 16.6667)], MONTHLY_REPORT_SCHEMA
    )
    out = os.path.join(scratch, "report")
    files.write_report(report, out, ("month", "airline"))
    files.write_report(report, out, ("month", "airline"))  # overwriting an older output
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    back = files.read_report(spark, out, MONTHLY_REPORT_SCHEMA)
    assert [tuple(r) for r in back.collect()] == [(1, "AA", 1.5, -2.0, 30.0, 16.6667), (2, "DL", None, None, None, 0.0005)]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        files.read_report(spark, empty, MONTHLY_REPORT_SCHEMA)


def _store_rows(spark, path):
    return store.read_store(spark, path).collect()


def test_ingest_replaces_delivered_months_and_is_repeatable(spark, scratch, small_tables):
    flights = files.read_table(spark, small_tables, "flights")
    lines = files.read_table(spark, small_tables, "landing_lines")
    path = os.path.join(scratch, "store")
    store.write_store(flights, path)
    store.ingest_landing(spark, lines, path, os.path.join(scratch, "staging1"))
    once = _store_rows(spark, path)
    assert_same_rows(once, store.ingest_flights(flights, lines).collect())
    store.ingest_landing(spark, lines, path, os.path.join(scratch, "staging2"))
    assert_same_rows(_store_rows(spark, path), once)
    assert store.read_store(spark, path).columns == STORED_COLUMNS


def test_load_delivery_folder_round_trip(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    _write_csv(os.path.join(folder, "202501_T_ONTIME_REPORTING.csv"), HEADER, [_record(month=1), _record(month=1)])
    _write_csv(os.path.join(folder, "202502_T_ONTIME_REPORTING.csv"), HEADER, [_record(month=2, carrier="DL")])
    path = os.path.join(scratch, "store")
    store.load_delivery_folder(spark, folder, path)
    first = store.read_store(spark, path)
    assert first.columns == STORED_COLUMNS
    rows = sorted((r["MONTH"], r["OP_UNIQUE_CARRIER"], r["source_file"]) for r in first.collect())
    assert rows == [(1, "AA", "202501_T_ONTIME_REPORTING.csv")] * 2 + [(2, "DL", "202502_T_ONTIME_REPORTING.csv")]
    assert sorted(p for p in os.listdir(path) if not p.startswith(".")) == ["YEAR=2025", "_SUCCESS"]
    first_rows = first.collect()
    store.load_delivery_folder(spark, folder, path)
    assert_same_rows(store.read_store(spark, path).collect(), first_rows)


def test_report_refresh_rewrites_only_affected_months(spark, scratch, small_tables):
    from flightstats.operators.reports import monthly_report_all_carriers
    from flightstats.plans import jobs
    from flightstats.plans.landing import incremental_monthly_report

    flights = files.read_table(spark, small_tables, "flights")
    lines = files.read_table(spark, small_tables, "landing_lines")
    path, report = os.path.join(scratch, "store"), os.path.join(scratch, "report")
    store.write_store(flights, path)
    monthly_report_all_carriers(store.read_store(spark, path)).write.parquet(report)
    jobs.refresh_report_after_ingest(spark, lines, path, report, os.path.join(scratch, "refresh1"))
    once = spark.read.parquet(report).collect()
    assert_same_rows(once, incremental_monthly_report(spark, small_tables).collect())
    assert_same_rows(once, monthly_report_all_carriers(store.read_store(spark, path)).collect())
    jobs.refresh_report_after_ingest(spark, lines, path, report, os.path.join(scratch, "refresh2"))
    assert_same_rows(spark.read.parquet(report).collect(), once)


def test_load_delivery_folder_sets_other_headers_aside(spark, scratch):
    folder, path, rejected = (os.path.join(scratch, name) for name in ("landing", "store", "rejected"))
    os.makedirs(folder)
    swapped = HEADER.replace("DEP_DELAY", "TMP").replace("ARR_DELAY", "DEP_DELAY").replace("TMP", "ARR_DELAY")
    _write_csv(os.path.join(folder, "202503_reordered.csv"), swapped, [_record(month=3)])
    _write_csv(os.path.join(folder, "202506_empty.csv"), "", [])
    with pytest.raises(ValueError):
        store.load_delivery_folder(spark, folder, path)
    assert not os.path.exists(path)
    _write_csv(os.path.join(folder, "202504_comma.csv"), HEADER + ",", [_record(month=4, extra=",")])
    _write_csv(os.path.join(folder, "202505_plain.csv"), HEADER, [_record(month=5)])
    found = store.load_delivery_folder(spark, folder, path, rejected)
    assert {(r.source_file, r.first_mismatch) for r in found.collect()} == {("202503_reordered.csv", "DEP_DELAY"), ("202506_empty.csv", "YEAR")}
    assert_same_rows(spark.read.parquet(rejected).collect(), found.collect())
    loaded = store.read_store(spark, path)
    assert sorted((r.MONTH, r.source_file) for r in loaded.collect()) == [(4, "202504_comma.csv"), (5, "202505_plain.csv")]
    # Both spellings of a line give the same values.
    assert len({tuple(r) for r in loaded.drop("MONTH", "source_file", "landed_at").collect()}) == 1

"""Stored rows with an unreadable date survive loads of other months; odd headers do not stop a load."""

import pytest

from flightstats.schema import DELIVERY_COLUMNS
from flightstats.sources import store
from flightstats.sources.store import ingest_landing, read_store


def _lines(spark, month, header, record):
    name = f"{month}_T_ONTIME_REPORTING_001.csv"
    # Made-up landing lines: one header and one record whose year cannot be read.
    return spark.createDataFrame([(name, 1, header), (name, 2, record)], "source_file string, line_no int, line string").selectExpr(
        "*", "timestamp'2025-12-01' as landed_at"
    )


def test_null_year_records_of_other_months_stay(spark, scratch):
    header, record = ",".join(DELIVERY_COLUMNS), "oops" + "," * (len(DELIVERY_COLUMNS) - 1)
    for month in ("202510", "202511", "202511"):
        ingest_landing(spark, _lines(spark, month, header, record), f"{scratch}/store", f"{scratch}/staging")
    files = sorted(row.source_file[:6] for row in read_store(spark, f"{scratch}/store").collect())
    assert files == ["202510", "202511"]


def test_a_load_that_stopped_is_finished_by_the_next(spark, scratch, monkeypatch):
    header, record = ",".join(DELIVERY_COLUMNS), "2025,10" + "," * (len(DELIVERY_COLUMNS) - 2)
    load = lambda month: ingest_landing(spark, _lines(spark, month, header, record), f"{scratch}/store", f"{scratch}/staging")
    load("202509")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            load("202510")
    assert read_store(spark, f"{scratch}/store").count() == 1
    load("202511")
    files = sorted(row.source_file[:6] for row in read_store(spark, f"{scratch}/store").collect())
    assert files == ["202509", "202510", "202511"]

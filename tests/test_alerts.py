"""Turnaround alerts from two streams that stop and start again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightstats.sources.files import read_table
from flightstats.streaming import alerts

from helpers import assert_same_rows


@pytest.mark.parametrize("late_by", [None, "200 days"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_a_restart_loses_and_repeats_no_alert(spark, small_tables, odd_tables, scratch, which, late_by):
    table = read_table(spark, small_tables if which == "small" else odd_tables, "extended_flights")
    parts = [table.filter(F.crc32(F.col("record_id").cast("string")) % 3 == k) for k in range(3)]

    def run():
        stream = lambda name: spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}")
        alerts.start_turnaround_alerts(stream("arrivals"), stream("departures"), f"{scratch}/out", f"{scratch}/ck", {"availableNow": True}, late_by).awaitTermination()

    # The sides land in opposite order, and copies of the first rows land again at the end.
    for k in range(3):
        parts[k].coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
        parts[2 - k].coalesce(1).write.mode("append").parquet(f"{scratch}/departures")
        run()
    parts[0].coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
    run()
    wanted = alerts.turnaround_alerts(table, table).collect()
    assert len(wanted) > 0
    assert_same_rows(alerts.read_alerts(spark, f"{scratch}/out").collect(), wanted)

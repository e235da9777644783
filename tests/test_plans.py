"""Physical plans of the headline reports: one scan, pushed filters, pruned columns, no Python."""

from __future__ import annotations

from flightstats.operators import history, versions
from flightstats.plans import reports
from flightstats.sources.files import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_report_is_one_scan_without_join(spark, small_tables):
    plan = _plan(reports.monthly_report(spark, small_tables))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [In(OP_UNIQUE_CARRIER" in plan
    # Only the columns the report reads leave the scan.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan[scan.index("ReadSchema:"):]
    assert "ARR_DELAY" not in read_schema and "DISTANCE" not in read_schema


def test_latest_versions_collapse_copies_before_keying(spark, small_tables):
    df = versions.latest_flight_versions(read_table(spark, small_tables, "flights"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # A combining distinct (partial aggregate before its shuffle) runs below the window.
    assert plan.count("Exchange hashpartitioning") == 2
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:]


def test_rows_dealt_by_day_move_once(spark, small_tables):
    flights = read_table(spark, small_tables, "flights")
    for df in (versions.latest_flight_versions(versions.by_day(flights)), history.flight_history(flights)):
        assert _final_plan(df).count("Exchange") == 1


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_bounded_sides_are_broadcast(spark, small_tables):
    from flightstats.plans import calendar, quality

    for df in (calendar.worst_delays_top5(spark, small_tables), quality.referential_check(spark, small_tables)):
        plan = _final_plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_store_loads_read_only_touched_partitions(spark, small_tables, scratch):
    from flightstats.sources import store

    path = f"{scratch}/store"
    store.write_store(read_table(spark, small_tables, "flights"), path)
    lines = read_table(spark, small_tables, "landing_lines")
    parts = store.touched_partitions(store.read_store(spark, path), lines)
    assert parts and len(parts) < 12
    df = store.read_store(spark, path).filter(store.partition_predicate(parts))
    scan = [l for l in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in l][0]
    assert "PartitionFilters: [" in scan and "PartitionFilters: []" not in scan


def test_comparing_deliveries_reads_their_months_only(spark, small_tables):
    from flightstats.plans import landing

    plan = _plan(landing.landing_vs_store_diff(spark, small_tables))
    assert "StringStartsWith(source_file" in plan


def test_daily_measures_read_the_flights_once(spark, small_tables):
    from flightstats.plans import calendar, network

    for df in (calendar.daily_flight_counts(spark, small_tables), calendar.delay_streaks(spark, small_tables), network.approx_heavy_routes(spark, small_tables)):
        assert _plan(df).count("FileScan parquet") == 1

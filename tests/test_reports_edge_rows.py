"""Headline reports on hand-written rows covering the NULL, cancellation and threshold rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightstats.operators import metrics, prepare, reports
from flightstats.schema import FLIGHT_CSV_SCHEMA

# Made-up flights for the test: (YEAR, MONTH, carrier, DEP_DELAY, ARR_DELAY, CANCELLED, DIVERTED, five causes).
EDGE_ROWS = [
    (2025, 1, "AA", 10, 20, 0, 0, 12, 0, 3, 0, 5),
    (2025, 1, "AA", -4, -10, 0, 0, None, None, None, None, None),
    (2024, 1, "AA", None, None, 0, 0, None, None, None, None, None),
    (2025, 1, "AA", 30, None, 0, 1, None, None, None, None, None),
    (2025, 1, "AA", 500, None, 1, 0, None, None, None, None, None),
    (2025, 1, "AA", 900, 900, None, 0, None, None, None, None, None),
    (2025, 2, "AA", None, None, 1, 0, None, None, None, None, None),
    (2025, 1, "DL", 2, 5, 0, 0, None, None, None, None, None),
    (2025, 2, "DL", None, None, 0, 0, None, None, None, None, None),
    (2025, None, "DL", 7, 5, 0, 0, None, None, None, None, None),
    (2025, 1, "UA", 90, 100, 0, 0, 100, 0, 0, 0, 0),
    (2025, 1, None, 1, 1, 0, 0, None, None, None, None, None),
    (2025, 1, None, 3, 3, 0, 0, None, None, None, None, None),
    (2025, 1, "B6", 0, None, 0, 0, None, None, None, None, None),
    (2025, 1, "B6", 0, None, 0, 0, None, None, None, None, None),
]
EDGE_COLUMNS = [
    "YEAR", "MONTH", "OP_UNIQUE_CARRIER", "DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]


@pytest.fixture(scope="module")
def edge(spark):
    def f(v):
        return None if v is None else float(v)

    rows = [
        tuple(v if i in (0, 1, 2) else f(v) for i, v in enumerate(r)) for r in EDGE_ROWS
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c in ('YEAR', 'MONTH') else ('string' if c == 'OP_UNIQUE_CARRIER' else 'double')}" for c in EDGE_COLUMNS))
    full = df
    for field in FLIGHT_CSV_SCHEMA.fields:
        if field.name not in EDGE_COLUMNS:
            full = full.withColumn(field.name, F.lit(None).cast(field.dataType))
    return full.select(*[f.name for f in FLIGHT_CSV_SCHEMA.fields])


def test_monthly_report_rules(edge):
    rows = [tuple(r) for r in reports.monthly_report(edge).collect()]
    # January AA merges two years, keeps the diverted flight, counts the NULL-flag row in
    # the rate only; February AA (fully cancelled) and the NULL month are absent.
    assert rows == [
        (1, "AA", 12.0, -4.0, 30.0, 16.6667),
        (1, "DL", 2.0, 2.0, 2.0, 0.0),
        (2, "DL", None, None, None, 0.0),
    ]


def test_one_pass_report_equals_joined_form(edge):
    keys = ("MONTH", "OP_UNIQUE_CARRIER")
    base = prepare.for_carriers(edge)
    joined = metrics.join_metrics(
        metrics.departure_stats(prepare.operated_flights(base), keys), metrics.cancellation_rate(base, keys), keys
    )
    one_pass = metrics.departure_report(base, keys)
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, one_pass.collect()), key=str)


def test_results_do_not_depend_on_partitioning(edge):
    a = sorted(map(tuple, reports.monthly_report(edge.repartition(1)).collect()), key=str)
    b = sorted(map(tuple, reports.monthly_report(edge.repartition(7)).collect()), key=str)
    assert a == b


def test_report_value_bounds(spark, small_tables):
    from flightstats.plans import reports as plans

    for r in plans.monthly_report_all_carriers(spark, small_tables).collect():
        assert 0.0 <= r["cancellation_rate"] <= 100.0
        if r["dep_delay_mean"] is not None:
            assert r["dep_delay_min"] - 0.005 <= r["dep_delay_mean"] <= r["dep_delay_max"] + 0.005

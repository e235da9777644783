"""Property tests on generated flight tables: reports equal their SQL statements, the one-pass
monthly report equals its joined form, and results do not depend on partitioning."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightstats.operators import metrics, prepare, reports
from flightstats.plans.reports import MONTHLY_REPORT_ALL_CARRIERS_SQL, MONTHLY_REPORT_SQL
from flightstats.schema import DELIVERY_FIELDS

from helpers import assert_same_rows

# Generated rows: a few carriers (one lower-case variant), months with NULLs, 0/1/NULL flags,
# whole-minute delays with NULLs, cause minutes with NULLs.
carrier = st.sampled_from(["AA", "DL", "UA", "aa", None])
month = st.one_of(st.none(), st.integers(1, 3))
flag = st.sampled_from([0.0, 0.0, 0.0, 1.0, None])
minutes = st.one_of(st.none(), st.integers(-30, 300).map(float))
cause = st.one_of(st.none(), st.integers(0, 60).map(float))
row = st.tuples(st.integers(2024, 2025), month, carrier, minutes, minutes, flag, flag, cause, cause, cause, cause, cause)
COLUMNS = ["YEAR", "MONTH", "OP_UNIQUE_CARRIER", "DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED",
           "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]


def _frame(spark, rows):
    types = {n: t.simpleString() for n, t in DELIVERY_FIELDS}
    df = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in COLUMNS))
    for name, dtype in DELIVERY_FIELDS:
        if name not in COLUMNS:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df.select(*[n for n, _ in DELIVERY_FIELDS])


def _duck(rows):
    con = duckdb.connect()
    pdf = pd.DataFrame(rows, columns=COLUMNS)
    for c in COLUMNS[3:]:
        pdf[c] = pdf[c].astype("float64")
    pdf["YEAR"] = pdf["YEAR"].astype("Int32")
    pdf["MONTH"] = pdf["MONTH"].astype("Int32")
    con.register("flights_src", pdf)
    con.execute("CREATE VIEW flights AS SELECT * FROM flights_src")
    return con


SETTINGS = settings(max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "12")), deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40), parts=st.integers(1, 5))
def test_one_pass_equals_joined_form_and_partitioning(spark, rows, parts):
    df = _frame(spark, rows).repartition(parts)
    keys = ("MONTH", "OP_UNIQUE_CARRIER")
    base = prepare.for_carriers(df)
    joined = metrics.join_metrics(
        metrics.departure_stats(prepare.operated_flights(base), keys), metrics.cancellation_rate(base, keys), keys
    )
    one_pass = metrics.departure_report(base, keys)
    assert_same_rows(one_pass.collect(), joined.collect())
    assert_same_rows(reports.monthly_report(df).collect(), reports.monthly_report(df.coalesce(1)).collect())

"""The flight history: later deliveries leave the reports of earlier dates as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightstats.operators import history
from flightstats.operators.reports import monthly_report
from flightstats.operators.versions import latest_flight_versions
from flightstats.sources.files import read_table


def test_reports_of_the_past_stay_and_the_last_one_is_the_present(spark, small_tables, scratch):
    flights = read_table(spark, small_tables, "flights")
    history.write_history(flights, f"{scratch}/all")
    everything = {(r.as_of, r.month, r.airline): tuple(r) for r in history.monthly_report_as_of(history.read_history(spark, f"{scratch}/all")).collect()}
    days = sorted({key[0] for key in everything})
    middle = days[len(days) // 2]
    landed_by_then = flights.filter(F.col("landed_at") < F.date_add(F.lit(middle), 1).cast("timestamp"))
    earlier = {(r.as_of, r.month, r.airline): tuple(r) for r in history.monthly_report_as_of(history.flight_history(landed_by_then)).collect()}
    assert earlier == {key: row for key, row in everything.items() if key[0] <= middle}
    present = {("now", r.month, r.airline): tuple(r) for r in monthly_report(latest_flight_versions(flights)).collect()}
    assert {("now", *key[1:]): row[1:] for key, row in everything.items() if key[0] == days[-1]} == present

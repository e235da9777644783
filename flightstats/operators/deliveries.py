"""Comparing landing deliveries with the stored table and refreshing reports after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.functions import file_month
from flightstats.operators.reports import monthly_report_all_carriers
from flightstats.schema import DELIVERY_COLUMNS, NATURAL_KEY
from flightstats.sources.landing import accepted_months, accepted_records
from flightstats.sources.store import delivered_month_predicate


def landing_vs_store_diff(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month delivered both in the store and in accepted landing files, flights by fate.

    Rows of both sides are tagged and aggregated together by (month, 27
    columns), NULL equal to NULL: one shuffle finds which distinct rows exist
    on which side.  Per (month, natural key) a key is on one side only, or on
    both with identical or differing sets of distinct rows.  The delivered
    months (a short list) are a static filter on the store's scan.
    """
    months = [r[0] for r in accepted_months(lines).collect()]
    store_side = stored.filter(delivered_month_predicate(months)).select(file_month().alias("file_month"), *DELIVERY_COLUMNS).withColumns(
        {"in_store": F.lit(1), "in_landing": F.lit(0)}
    )
    landing_side = accepted_records(lines).select(file_month().alias("file_month"), *DELIVERY_COLUMNS).withColumns(
        {"in_store": F.lit(0), "in_landing": F.lit(1)}
    )
    rows = (
        store_side.unionByName(landing_side)
        .groupBy("file_month", *DELIVERY_COLUMNS)
        .agg(F.max("in_store").alias("s"), F.max("in_landing").alias("l"))
    )
    keys = rows.groupBy("file_month", *NATURAL_KEY).agg(
        F.max("s").alias("s"), F.max("l").alias("l"), F.max(F.col("s") != F.col("l")).alias("differs")
    )
    per_month = keys.groupBy("file_month").agg(
        F.count(F.when((F.col("s") == 1) & (F.col("l") == 0), 1)).alias("only_stored"),
        F.count(F.when((F.col("s") == 0) & (F.col("l") == 1), 1)).alias("only_landing"),
        F.count(F.when((F.col("s") == 1) & (F.col("l") == 1) & F.col("differs"), 1)).alias("changed"),
        F.count(F.when((F.col("s") == 1) & (F.col("l") == 1) & ~F.col("differs"), 1)).alias("unchanged"),
        F.max("s").alias("any_s"),
        F.max("l").alias("any_l"),
    )
    return per_month.filter((F.col("any_s") == 1) & (F.col("any_l") == 1)).drop("any_s", "any_l")


def affected_report_months(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Report months (MONTH values) whose rows an ingest of ``lines`` removes or adds."""
    months = F.broadcast(accepted_months(lines))  # one row per delivered month
    leaving = stored.join(months, file_month(stored["source_file"]) == months["file_month"], "left_semi")
    return (
        leaving.select("MONTH")
        .unionByName(accepted_records(lines).select("MONTH"))
        .filter(F.col("MONTH").isNotNull())
        .distinct()
    )


def refresh_monthly_report(report: DataFrame, store_after: DataFrame, months: DataFrame | list[int]) -> DataFrame:
    """An all-carrier monthly report with the rows of ``months`` recomputed from ``store_after``.

    Only the flights of the affected months are read again; other report rows
    are kept as stored.  Given as a list (at most the twelve month numbers),
    the months become a static filter on MONTH, which prunes a store
    partitioned by month; given as a DataFrame they are applied as a broadcast
    semi-join.
    """
    if isinstance(months, list):
        keep = report.filter(~F.col("month").isin(months) | F.col("month").isNull())
        fresh = monthly_report_all_carriers(store_after.filter(F.col("MONTH").isin(months)))
        return keep.unionByName(fresh)
    m = F.broadcast(months.select(F.col("MONTH").alias("_month")))  # at most twelve month numbers
    keep = report.join(m, report["month"] == m["_month"], "left_anti")
    fresh = monthly_report_all_carriers(store_after.join(m, store_after["MONTH"] == m["_month"], "left_semi"))
    return keep.unionByName(fresh)

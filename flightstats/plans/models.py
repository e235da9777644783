"""Learned models over the flight records, read from a folder of tables.

These queries have no fixed result; the tests check them against held-out
data and brute-force recomputation instead of reference SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import flight_date
from flightstats.operators import models as ops
from flightstats.sources.files import read_table


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def late_arrival_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out metrics of a classifier of 15-minute-late arrivals fitted on earlier flights."""
    return ops.late_arrival_classifier(_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def late_arrival_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a 15-minute-late arrival for the newest month's flights, learned from earlier months."""
    return ops.late_arrival_predictions(_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probabilities of the latest 30 days' flights from a model of the earlier ones.

    The latest days stand for the upcoming schedule: the model never sees their outcomes.
    """
    flights = _flights(spark, tables_dir)
    airports = read_table(spark, tables_dir, "airports")
    dated = flights.withColumn("_d", flight_date())
    last = dated.agg(F.max("_d")).first()[0]
    cutoff = F.date_sub(F.lit(last), 30)
    history = dated.filter(F.col("_d") < cutoff).drop("_d")
    upcoming = dated.filter(F.col("_d") >= cutoff).drop("_d")
    return ops.cancellation_risk(history, airports, upcoming)


def delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's mean arrival delay forecast for the three months after the data's last."""
    return ops.delay_forecast(_flights(spark, tables_dir))


def airport_delay_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports grouped by their hourly and monthly delay and cancellation profiles."""
    return ops.airport_delay_clusters(_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def delay_cause_attribution_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated cause minutes of late flights whose causes are missing or do not add up."""
    return ops.delay_cause_attribution(_flights(spark, tables_dir))

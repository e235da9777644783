"""Model-based queries checked on held-out data and against brute-force recomputation."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.sql import functions as F

from flightstats.operators import models
from flightstats.plans import models as plans
from flightstats.schema import CAUSE_COLUMNS
from flightstats.sources.files import read_table


def test_holt_forecast_by_hand():
    # level/trend start at 1 and 2-1; alpha 0.5, beta 0.2 over 1, 2, 4.
    level, trend = 1.0, 1.0
    for y in (2.0, 4.0):
        prev = level
        level = 0.5 * y + 0.5 * (level + trend)
        trend = 0.2 * (level - prev) + 0.8 * trend
    assert models.holt_forecast([1.0, 2.0, 4.0], 2) == pytest.approx([level + trend, level + 2 * trend])


def test_delay_forecast_matches_series(spark, small_tables):
    flights = read_table(spark, small_tables, "flights")
    got = {(r["carrier"], r["step"]): r for r in plans.delay_forecast(spark, small_tables).collect()}
    series = {}
    for r in models.monthly_delay_series(flights).collect():
        series.setdefault(r["carrier"], {})[r["year"] * 12 + r["month"] - 1] = r["arr_delay_mean"]
    assert {c for c, _ in got} == set(series)
    assert all(c == c.strip().upper() for c in series)
    end = max(max(points) for points in series.values())
    for carrier, points in series.items():
        lo, hi = min(points), end
        values, last = [], None
        for i in range(lo, hi + 1):
            last = points.get(i, last)
            values.append(last)
        want = models.holt_forecast(values, 3)
        for step in (1, 2, 3):
            row = got[(carrier, step)]
            assert row["forecast_arr_delay_mean"] == pytest.approx(round(want[step - 1], 2), abs=0.006)
            assert row["year"] * 12 + row["month"] - 1 == hi + step


def test_cause_attribution_beats_uniform_split_on_held_out_flights(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/sf0.01", "flights")
    complete = models.complete_cause_flights(flights).withColumn("_h", F.abs(F.xxhash64(*flights.columns)) % 5)
    train, test = complete.filter("_h != 0").drop("_h"), complete.filter("_h = 0").drop("_h")
    est = models.attribute_causes(train, test)
    joined = est.join(
        test.select(*[F.col(c).alias(f"a_{c}") for c in ["YEAR", "MONTH", "DAY_OF_MONTH", "OP_UNIQUE_CARRIER",
                                                          "OP_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID", "source_file"]],
                    *CAUSE_COLUMNS).dropDuplicates(),
        (F.col("YEAR") == F.col("a_YEAR")) & (F.col("MONTH") == F.col("a_MONTH"))
        & (F.col("DAY_OF_MONTH") == F.col("a_DAY_OF_MONTH")) & (F.col("OP_UNIQUE_CARRIER") == F.col("a_OP_UNIQUE_CARRIER"))
        & (F.col("OP_CARRIER_FL_NUM") == F.col("a_OP_CARRIER_FL_NUM"))
        & (F.col("ORIGIN_AIRPORT_ID") == F.col("a_ORIGIN_AIRPORT_ID")) & (F.col("source_file") == F.col("a_source_file")),
    )
    model_err = sum(F.abs(F.col(f"est_{c.lower()}") - F.col(c)) for c in CAUSE_COLUMNS)
    uniform_err = sum(F.abs(F.col("arr_delay") / 5 - F.col(c)) for c in CAUSE_COLUMNS)
    row = joined.agg(F.avg(model_err).alias("m"), F.avg(uniform_err).alias("u"), F.count(F.lit(1)).alias("n")).first()
    assert row["n"] > 100
    assert row["m"] < row["u"]
    sums = est.select((sum(F.col(f"est_{c.lower()}") for c in CAUSE_COLUMNS) - F.col("arr_delay")).alias("d"))
    assert sums.agg(F.max(F.abs("d"))).first()[0] < 1e-6


def test_cause_attribution_targets_are_the_incomplete_late_flights(spark, small_tables):
    out = plans.delay_cause_attribution_model(spark, small_tables)
    flights = read_table(spark, small_tables, "flights")
    assert out.count() == models.cause_attribution_targets(flights).count()
    assert {r[0] for r in out.select("model_level").distinct().collect()} <= {"carrier_origin", "carrier", "all"}


def test_airport_clusters_cover_every_origin_and_repeat(spark, small_tables):
    a = {r["airport_id"]: r["cluster"] for r in plans.airport_delay_clusters(spark, small_tables).collect()}
    b = {r["airport_id"]: r["cluster"] for r in plans.airport_delay_clusters(spark, small_tables).collect()}
    assert a == b
    flights = read_table(spark, small_tables, "flights")
    origins = {r[0] for r in flights.filter(F.col("ORIGIN_AIRPORT_ID").isNotNull()).select("ORIGIN_AIRPORT_ID").distinct().collect()}
    assert set(a) == origins
    assert set(a.values()) <= {0, 1, 2, 3}


def test_late_arrival_classifier_held_out(spark, data_dir):
    m = {r["metric"]: r["value"] for r in plans.late_arrival_classifier(spark, f"{data_dir}/sf0.01").collect()}
    assert m["test_rows"] > 0 and m["train_rows"] > m["test_rows"]
    assert m["auc_roc"] >= 0.5
    assert abs(m["mean_probability"] - m["base_rate"]) < 0.1


def test_cancellation_risk_scores_upcoming_flights(spark, small_tables):
    out = plans.cancellation_risk_model(spark, small_tables)
    rows = out.collect()
    assert rows
    assert all(0.0 <= r["cancel_probability"] <= 1.0 for r in rows)
    keys = [(r["year"], r["month"], r["day_of_month"], r["carrier"], r["fl_num"], r["origin_airport_id"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_cancellation_model_held_out(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    examples = models.cancellation_examples(read_table(spark, tables, "flights"), read_table(spark, tables, "airports"))
    train, test = models.time_split(examples, 90)
    metrics = models.evaluate_classifier(models.fit_classifier(train), test)
    assert metrics["test_rows"] > 0
    assert metrics["auc_roc"] > 0.5
    assert abs(metrics["mean_probability"] - metrics["base_rate"]) < 0.05


def test_late_arrival_predictions_of_the_newest_month(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    flights = read_table(spark, tables, "flights").filter("CANCELLED = 0 and DIVERTED = 0 and ARR_DELAY is not null and MONTH is not null")
    place = F.col("YEAR") * 100 + F.col("MONTH")
    newest = flights.agg(F.max(place)).first()[0]
    base = flights.filter(place < newest).agg(F.avg((F.col("ARR_DELAY") >= 15).cast("double"))).first()[0]
    late = F.col("late").cast("double")
    found = plans.late_arrival_predictions(spark, tables).agg(
        F.count("probability").alias("n"), F.avg((F.col("probability") - late) ** 2).alias("error"), F.avg((base - late) ** 2).alias("plain")
    ).first()
    assert found["n"] == flights.filter(place == newest).count()
    assert found["error"] <= found["plain"]


def test_repeated_codes_do_not_squeeze_examples_into_one_task(spark):
    codes = [F.lit("12345").alias(c) for c in models.CATEGORICAL]
    rows = spark.range(20_000, numPartitions=1).select(*codes, *[F.lit(1.5).alias(c) for c in models.NUMERIC], F.lit(0.0).alias("label"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        stored = models.stored_examples(rows)
        assert stored.count() == 20_000 and stored.rdd.getNumPartitions() >= 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_training_tasks_read_few_examples_each(spark, monkeypatch):
    monkeypatch.setattr(models, "TASK_EXAMPLES", 100_000)
    codes = [F.lit("12345").alias(c) for c in models.CATEGORICAL]
    rows = spark.range(400_000, numPartitions=1).select(*codes, *[F.lit(1.5).alias(c) for c in models.NUMERIC], F.lit(0.0).alias("label"))
    stored = models.stored_examples(rows)
    with models.small_tasks(stored):
        read = [r["count"] for r in stored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(read) == 400_000 and max(read) <= 200_000


def test_evaluation_tasks_read_few_scores_each(spark, monkeypatch):
    monkeypatch.setattr(models, "TASK_EXAMPLES", 250_000)
    read = []

    def evaluate(self, scored, *args):
        read.append([r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()])
        return Evaluator.evaluate(self, scored, *args)

    monkeypatch.setattr(BinaryClassificationEvaluator, "evaluate", evaluate)
    codes = [F.lit("12345").alias(c) for c in models.CATEGORICAL]
    rows = spark.range(1_000_000, numPartitions=1).select(*codes, *[F.lit(1.5).alias(c) for c in models.NUMERIC], (F.col("id") % 4 == 0).cast("double").alias("label"))
    found = models.evaluate_classifier(models.fit_classifier(rows.limit(1000)), rows)
    assert (found["test_rows"], found["base_rate"], found["accuracy"], found["auc_roc"]) == (1_000_000, 0.25, 0.75, 0.5)
    assert len(read) == 2 and all(sum(r) == 1_000_000 and max(r) <= 600_000 for r in read)


def test_training_leaves_the_session_settings_as_they_were(spark, small_tables):
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "3")
    try:
        plans.late_arrival_classifier(spark, small_tables)
        assert spark.conf.get(setting) == "3"
    finally:
        spark.conf.unset(setting)
    plans.late_arrival_classifier(spark, small_tables)
    assert spark.conf.get(setting, None) is None

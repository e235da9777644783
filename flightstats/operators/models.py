"""Learned models over the flight records: late arrival, cancellation risk, delay forecast,
airport clusters and delay-cause attribution.

Training sets are built with DataFrame aggregates and MLlib pipelines
(``StringIndexer`` -> ``OneHotEncoder`` -> ``VectorAssembler`` -> estimator), whose
fitting runs as distributed aggregations over the partitions of the training
rows.  Iterative estimators read their input many times, so the assembled
training set is persisted (memory, spilling to disk) for the fit and released
after it.  Held-out evaluation splits by time: the last ``holdout_days`` of the
data are scored by a model fitted on the earlier days.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightstats.functions import flight_date, is_completed, is_operated
from flightstats.functions.columns import cause_sum, trim_code
from flightstats.operators.versions import latest_flight_versions
from flightstats.schema import CAUSE_COLUMNS, NATURAL_KEY
from flightstats.sources.scratch import scratch_path

CATEGORICAL = ["carrier", "origin", "dest", "month_s", "weekday_s", "dep_hour_s", "origin_state"]
NUMERIC = ["distance_k", "origin_lat", "origin_lon"]
# Examples that one task reads to train or to evaluate, some 70 MB once their features are assembled.
TASK_EXAMPLES = 500_000


def flight_features(df: DataFrame, airports: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Schedule, carrier, route and calendar features of each flight row.

    Keeps the flight's natural key, ``flight_date``, the label sources and the columns in ``extra``.  The
    airport lookup (one row per airport) is broadcast for the origin's coordinates.
    """
    coords = F.broadcast(
        airports.select(
            F.col("airport_id").alias("_aid"),
            F.coalesce("latitude", F.lit(0.0)).alias("origin_lat"),
            F.coalesce("longitude", F.lit(0.0)).alias("origin_lon"),
        )
    )
    hour = F.expr("CRS_DEP_TIME div 100") % 24
    rows = df.withColumn("flight_date", flight_date())
    rows = rows.join(coords, rows["ORIGIN_AIRPORT_ID"] == coords["_aid"], "left")
    return rows.select(
        *NATURAL_KEY,
        *extra,
        "flight_date",
        "CANCELLED",
        "DIVERTED",
        "ARR_DELAY",
        F.coalesce(trim_code("OP_UNIQUE_CARRIER"), F.lit("NA")).alias("carrier"),
        F.coalesce(F.col("ORIGIN_AIRPORT_ID").cast("string"), F.lit("NA")).alias("origin"),
        F.coalesce(F.col("DEST_AIRPORT_ID").cast("string"), F.lit("NA")).alias("dest"),
        F.coalesce(F.col("ORIGIN_STATE_ABR"), F.lit("NA")).alias("origin_state"),
        F.coalesce(F.col("MONTH").cast("string"), F.lit("NA")).alias("month_s"),
        F.coalesce((F.weekday("flight_date") + 1).cast("string"), F.lit("NA")).alias("weekday_s"),
        F.coalesce(hour.cast("string"), F.lit("NA")).alias("dep_hour_s"),
        (F.nanvl(F.coalesce(F.col("DISTANCE"), F.lit(0.0)), F.lit(0.0)) / 1000.0).alias("distance_k"),
        F.coalesce("origin_lat", F.lit(0.0)).alias("origin_lat"),
        F.coalesce("origin_lon", F.lit(0.0)).alias("origin_lon"),
    )


def classifier_pipeline(reg_param: float = 0.001, max_iter: int = 40) -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec + NUMERIC, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param),
        ]
    )


def stored_rows(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` stored as they are and read back.

    Spark cuts files by size.  Repeated codes compress to almost nothing, which would give one task many
    millions of rows to unpack; without compression the parts hold about as many rows as they take memory.
    A part ends where a row group does, so these are small.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.options(**{"compression": "none", "parquet.enable.dictionary": "false", "parquet.block.size": str(8 << 20)}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_examples(train: DataFrame) -> DataFrame:
    """The columns that a classifier learns from, stored and read back."""
    return stored_rows(train.select(*CATEGORICAL, *NUMERIC, "label"), "features")


@contextmanager
def small_tasks(examples: DataFrame) -> Iterator[None]:
    """While this holds, tasks that scan ``examples`` get about ``TASK_EXAMPLES`` rows at most, however many there are."""
    spark, setting = examples.sparkSession, "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    least = max(int(before or 0), spark.sparkContext.defaultParallelism)
    spark.conf.set(setting, max(least, -(-examples.count() // TASK_EXAMPLES)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def fit_classifier(train: DataFrame, reg_param: float = 0.001, max_iter: int = 40) -> PipelineModel:
    """Fit the feature pipeline and a logistic regression on ``label``.

    The features are stored first and the fitted pipeline is saved and loaded again: training tasks only scan
    a plain table, and the model carries no reference to the training job.
    """
    fitted = scratch_path(train.sparkSession, "classifier")
    examples = stored_examples(train)
    with small_tasks(examples):
        model = classifier_pipeline(reg_param, max_iter).fit(examples)
    model.write().save(fitted)
    return PipelineModel.load(fitted)


def time_split(rows: DataFrame, holdout_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Rows before and from the cutoff ``holdout_days`` before the last flight date."""
    last = rows.agg(F.max("flight_date")).first()[0]
    cutoff = F.date_sub(F.lit(last), holdout_days)
    return rows.filter(F.col("flight_date") < cutoff), rows.filter(F.col("flight_date") >= cutoff)


def evaluate_classifier(model: PipelineModel, test: DataFrame) -> dict[str, float]:
    """Held-out area under the ROC and PR curves, accuracy at 0.5, base rate and size.

    The scores are stored first.  Flights lie in order of date, so the held-out days fill a few parts of the
    table; each measure would read all scores of such a part in one task.
    """
    scores = model.transform(test).select(
        "label", vector_to_array("rawPrediction")[1].alias("rawPrediction"), "prediction", vector_to_array("probability")[1].alias("p")
    )
    scored = stored_rows(scores, "scores")
    with small_tasks(scored):
        roc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
        pr = BinaryClassificationEvaluator(metricName="areaUnderPR").evaluate(scored)
        stats = scored.agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg("label").alias("base_rate"),
            F.avg("p").alias("mean_probability"),
            F.count(F.lit(1)).alias("rows"),
        ).first()
    return {
        "auc_roc": roc,
        "auc_pr": pr,
        "accuracy": stats["accuracy"],
        "base_rate": stats["base_rate"],
        "mean_probability": stats["mean_probability"],
        "test_rows": float(stats["rows"]),
    }


def _metrics_frame(spark: SparkSession, metrics: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(
        [(k, float(v)) for k, v in metrics.items()], "metric string, value double"
    )


def late_arrival_examples(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Completed flights with an arrival delay, labelled 1 when 15 or more minutes late."""
    feats = flight_features(df.filter(is_completed() & F.col("ARR_DELAY").isNotNull()), airports)
    return feats.withColumn("label", (F.col("ARR_DELAY") >= 15).cast("double")).filter(F.col("flight_date").isNotNull())


def late_arrival_classifier(df: DataFrame, airports: DataFrame, holdout_days: int = 90) -> DataFrame:
    """Fit the late-arrival classifier on earlier flights and report its held-out metrics."""
    train, test = time_split(late_arrival_examples(df, airports), holdout_days)
    model = fit_classifier(train)
    metrics = evaluate_classifier(model, test)
    metrics["train_rows"] = float(train.count())
    return _metrics_frame(df.sparkSession, metrics)


def late_arrival_predictions(df: DataFrame, airports: DataFrame, reg_param: float = 0.02) -> DataFrame:
    """Probability of arriving 15 or more minutes late for every completed flight of the newest month.

    The model learns from the earlier months and sees only what is known before departure.  Values that
    are missing or new count as a category of their own.  Without earlier flights the probability is 0.5.
    """
    known = df.filter(is_completed() & F.col("ARR_DELAY").isNotNull() & F.col("MONTH").isNotNull())
    place = F.col("YEAR") * 100 + F.col("MONTH")
    newest = known.agg(F.max(place)).first()[0]
    late = F.col("ARR_DELAY") >= 15
    target = known.filter(place == newest)
    wanted = flight_features(target, airports, ["DEST_AIRPORT_ID", "CRS_DEP_TIME"])
    train = flight_features(known.filter(place < newest), airports).withColumn("label", late.cast("double"))
    if train.isEmpty():
        scored = wanted.withColumn("chance", F.lit(0.5))
    else:
        scored = fit_classifier(train, reg_param).transform(wanted).withColumn("chance", vector_to_array("probability")[1])
    return scored.select(
        F.col("YEAR").alias("year"),
        F.col("MONTH").alias("month"),
        F.col("DAY_OF_MONTH").alias("day_of_month"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("OP_CARRIER_FL_NUM").alias("fl_num"),
        F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
        F.col("DEST_AIRPORT_ID").alias("dest_airport_id"),
        F.col("CRS_DEP_TIME").alias("crs_dep_time"),
        late.alias("late"),
        F.col("chance").alias("probability"),
    )


def cancellation_examples(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with a cancellation flag, labelled 1 when cancelled."""
    feats = flight_features(df.filter(F.col("CANCELLED").isin(0, 1)), airports)
    return feats.withColumn("label", F.col("CANCELLED").cast("double")).filter(F.col("flight_date").isNotNull())


def cancellation_risk(df: DataFrame, airports: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Cancellation probability of each upcoming flight from a model fitted on the flights ``df``.

    ``upcoming`` holds flight rows to score (for example the records of newly
    landed files, or the latest days of the store); each flight gets one
    probability, from its latest version.
    """
    model = fit_classifier(cancellation_examples(df, airports))
    to_score = flight_features(latest_flight_versions(upcoming).dropDuplicates(NATURAL_KEY), airports)
    scored = model.transform(to_score)
    return scored.select(
        F.col("YEAR").alias("year"),
        F.col("MONTH").alias("month"),
        F.col("DAY_OF_MONTH").alias("day_of_month"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("OP_CARRIER_FL_NUM").alias("fl_num"),
        F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
        F.col("dest").alias("dest"),
        F.col("dep_hour_s").alias("dep_hour"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


# Forecast ------------------------------------------------------------------------------------

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("forecast_arr_delay_mean", T.DoubleType()),
        T.StructField("history_months", T.IntegerType()),
    ]
)


def holt_forecast(values: Sequence[float], horizon: int, alpha: float = 0.5, beta: float = 0.2) -> list[float]:
    """Holt's linear exponential smoothing: forecasts ``horizon`` steps after ``values``."""
    level, trend = float(values[0]), 0.0
    if len(values) > 1:
        trend = float(values[1]) - float(values[0])
    for y in values[1:]:
        prev = level
        level = alpha * float(y) + (1 - alpha) * (level + trend)
        trend = beta * (level - prev) + (1 - beta) * trend
    return [level + (h + 1) * trend for h in range(horizon)]


def monthly_delay_series(df: DataFrame) -> DataFrame:
    """Mean arrival delay of completed flights per carrier (its cleaned code) and calendar month."""
    return (
        df.filter(is_completed() & F.col("ARR_DELAY").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull())
        .filter(F.col("YEAR").isNotNull() & F.col("MONTH").between(1, 12))
        .groupBy(trim_code("OP_UNIQUE_CARRIER").alias("carrier"), F.col("YEAR").alias("year"), F.col("MONTH").alias("month"))
        .agg(F.avg("ARR_DELAY").alias("arr_delay_mean"))
    )


def delay_forecast(df: DataFrame, horizon: int = 3, alpha: float = 0.5, beta: float = 0.2) -> DataFrame:
    """Forecast each carrier's monthly mean arrival delay for the ``horizon`` months after the data's last.

    Months without flights since a carrier's first are filled from the
    previous month, so every series advances by calendar month to the same end.  Each carrier's
    series (one value per month) is smoothed in its own group.
    """

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(idx=pdf["year"] * 12 + pdf["month"] - 1).sort_values("idx")
        full = pd.Series(pdf["arr_delay_mean"].to_numpy(), index=pdf["idx"].to_numpy())
        full = full.reindex(np.arange(full.index.min(), pdf["last"].iloc[0] + 1)).ffill()
        preds = holt_forecast(full.to_list(), horizon, alpha, beta)
        last = int(full.index.max())
        rows = []
        for h, p in enumerate(preds):
            i = last + h + 1
            rows.append((pdf["carrier"].iloc[0], i // 12, i % 12 + 1, h + 1, round(p, 2), int(len(pdf))))
        return pd.DataFrame(rows, columns=[f.name for f in FORECAST_SCHEMA.fields])

    last = F.max(F.col("year") * 12 + F.col("month") - 1).over(Window.partitionBy())
    return monthly_delay_series(df).withColumn("last", last).groupBy("carrier").applyInPandas(forecast, FORECAST_SCHEMA)


# Airport clusters ----------------------------------------------------------------------------

HOUR_BLOCKS = 6


def airport_profiles(df: DataFrame) -> DataFrame:
    """Per origin airport: mean departure delay and cancellation rate by four-hour block and by month.

    Missing cells (no such flight in a block or month) take the airport's overall figure.
    """
    block = (F.expr("CRS_DEP_TIME div 100") % 24 / 4).cast("int")
    operated_delay = F.when(is_operated(), F.col("DEP_DELAY"))
    cancelled = (F.col("CANCELLED") == 1).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("departures"),
        F.avg(operated_delay).alias("all_mean"),
        F.avg(cancelled).alias("cancel_rate"),
    ]
    cells = {f"h{b}": block == b for b in range(HOUR_BLOCKS)} | {f"m{m}": F.col("MONTH") == m for m in range(1, 13)}
    for name, inside in cells.items():
        aggs += [F.avg(F.when(inside, operated_delay)).alias(name), F.avg(F.when(inside, cancelled)).alias(f"cancel_{name}")]
    prof = df.filter(F.col("ORIGIN_AIRPORT_ID").isNotNull()).groupBy(
        F.col("ORIGIN_AIRPORT_ID").alias("airport_id")
    ).agg(*aggs)
    return prof.select(
        "airport_id",
        "departures",
        F.coalesce("cancel_rate", F.lit(0.0)).alias("cancel_rate"),
        *[F.coalesce(F.col(c), F.col("all_mean"), F.lit(0.0)).alias(c) for c in cells],
        *[F.coalesce(F.col(f"cancel_{c}"), F.col("cancel_rate"), F.lit(0.0)).alias(f"cancel_{c}") for c in cells],
    )


def airport_delay_clusters(df: DataFrame, airports: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group airports into ``k`` clusters of similar delay and cancellation profiles (k-means).

    The profiles, one row per airport, are written once; every step of the fit reads that table.
    """
    path = scratch_path(df.sparkSession, "airport-profiles")
    airport_profiles(df).write.parquet(path)
    prof = df.sparkSession.read.parquet(path)
    cells = [c for c in prof.columns if c not in ("airport_id", "departures")]
    assembled = VectorAssembler(inputCols=cells, outputCol="raw").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).select("airport_id", "departures", F.col("cluster").cast("int"), "cancel_rate")
    names = F.broadcast(airports.select(F.col("airport_id").alias("_aid"), "airport_code"))
    return clustered.join(names, clustered["airport_id"] == names["_aid"], "left").select(
        "airport_id", "airport_code", "cluster", "departures", F.round("cancel_rate", 4).alias("cancel_rate")
    )


# Cause attribution ---------------------------------------------------------------------------

CAUSE_SHARE = [f"share_{c.lower()}" for c in CAUSE_COLUMNS]


def _consistent_causes():
    """All five causes are present and add up to the arrival delay; a missing one makes the sum NULL."""
    return F.coalesce(cause_sum() == F.col("ARR_DELAY"), F.lit(False))


def complete_cause_flights(df: DataFrame) -> DataFrame:
    """Late completed flights whose five causes are all present and add up to the arrival delay."""
    return df.filter(is_completed() & (F.col("ARR_DELAY") >= 15) & _consistent_causes())


def cause_attribution_targets(df: DataFrame) -> DataFrame:
    """Late completed flights whose causes are missing or do not add up to the arrival delay."""
    return df.filter(is_completed() & (F.col("ARR_DELAY") >= 15) & ~_consistent_causes())


def cause_shares(train: DataFrame, prior_minutes: float = 600.0) -> DataFrame:
    """Cause shares of delay minutes per (carrier, origin), with those of the carrier and of all flights.

    A group's share is the mean of its own and its parent's, weighted by the group's delay minutes against
    ``prior_minutes``: small groups lean on the carrier, small carriers on all flights.  The training
    flights are read once, into a table bounded by carriers times airports.
    """
    path = scratch_path(train.sparkSession, "cause-minutes")
    keys = ["OP_UNIQUE_CARRIER", "ORIGIN_AIRPORT_ID"]
    train.groupBy(*keys).agg(F.sum("ARR_DELAY").alias("minutes"), *[F.sum(c).alias(c) for c in CAUSE_COLUMNS]).write.parquet(path)
    sums = train.sparkSession.read.parquet(path)
    everyone, carrier = Window.partitionBy(), Window.partitionBy("OP_UNIQUE_CARRIER")

    def leaning(minutes, whole, parent):
        return (minutes + prior_minutes * parent) / (whole + prior_minutes)

    columns = []
    for cause, share in zip(CAUSE_COLUMNS, CAUSE_SHARE):
        overall = F.sum(cause).over(everyone) / F.sum("minutes").over(everyone)
        of_carrier = leaning(F.sum(cause).over(carrier), F.sum("minutes").over(carrier), overall)
        columns += [overall.alias(f"o_{share}"), of_carrier.alias(f"c_{share}"), leaning(F.col(cause), F.col("minutes"), of_carrier).alias(f"r_{share}")]
    return sums.select(*keys, *columns)


def attribute_causes(train: DataFrame, targets: DataFrame, prior_minutes: float = 600.0) -> DataFrame:
    """Estimated cause minutes of ``targets``: their arrival delay split by the learned shares.

    A flight takes the shares of its carrier and origin, of its carrier if that pair is new, or of all
    flights if the carrier is new too; an even split if there is nothing to learn from.  Share tables are
    bounded by carriers times airports and are broadcast to the target flights.
    """
    path = scratch_path(train.sparkSession, "cause-shares")
    cause_shares(train, prior_minutes).write.parquet(path)
    shares = train.sparkSession.read.parquet(path)
    r = F.broadcast(shares.select(F.col("OP_UNIQUE_CARRIER").alias("_rc"), F.col("ORIGIN_AIRPORT_ID").alias("_ro"), *[f"r_{s}" for s in CAUSE_SHARE]))
    by_carrier = shares.groupBy(F.col("OP_UNIQUE_CARRIER").alias("_cc")).agg(*[F.first(f"c_{s}").alias(f"c_{s}") for s in CAUSE_SHARE])
    o = shares.select(*[f"o_{s}" for s in CAUSE_SHARE]).first()
    t = targets.join(
        r, (targets["OP_UNIQUE_CARRIER"] == r["_rc"]) & (targets["ORIGIN_AIRPORT_ID"] == r["_ro"]), "left"
    ).join(F.broadcast(by_carrier), targets["OP_UNIQUE_CARRIER"] == F.col("_cc"), "left")
    level = F.when(F.col(f"r_{CAUSE_SHARE[0]}").isNotNull(), "carrier_origin").when(
        F.col(f"c_{CAUSE_SHARE[0]}").isNotNull(), "carrier"
    ).otherwise("all")
    out = [F.col(k) for k in NATURAL_KEY] + [F.col("source_file"), F.col("ARR_DELAY").alias("arr_delay")]
    for cause, s in zip(CAUSE_COLUMNS, CAUSE_SHARE):
        share = F.coalesce(F.col(f"r_{s}"), F.col(f"c_{s}"), F.lit(float(o[f"o_{s}"]) if o is not None else 0.2))
        out.append((F.col("ARR_DELAY") * share).alias(f"est_{cause.lower()}"))
    return t.select(*out, level.alias("model_level"))


def delay_cause_attribution(df: DataFrame, prior_minutes: float = 600.0) -> DataFrame:
    """Estimated cause minutes for late flights with missing or inconsistent causes."""
    return attribute_causes(complete_cause_flights(df), cause_attribution_targets(df), prior_minutes)

"""From raw documents to a training mix: language, near duplicates, benchmark passages, personal data, mixing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.decontaminate import benchmark_overlaps
from flightstats.llm.dedup import near_duplicates
from flightstats.llm.language import UNKNOWN, fit, identify
from flightstats.llm.mixing import mix_sources
from flightstats.llm.personal_data import mask_personal_data
from flightstats.llm.tasks import stored


#: Languages to keep, as `lang` names them; None keeps every language that the labelled documents name.
LANGUAGES: tuple[str, ...] | None = None
#: Benchmark items of which a document holds fewer words than this are common speech and no reason to drop it.
LEAST_WORDS = 8


def known_language(spark: SparkSession, docs: DataFrame, tables: str, languages: tuple[str, ...] | None = LANGUAGES) -> DataFrame:
    """Documents that the network finds to be in one of `languages`, whatever their label says; a missing `lang` is
    filled in. Those without text or without a letter go. If no document is labelled, there is nothing to tell
    languages by, and all others stay."""
    net = fit(docs)
    if net is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, net)
    wanted = F.col("lang_pred") != UNKNOWN if languages is None else F.col("lang_pred").isin(*languages)
    return found.filter(wanted).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id. Rows without a doc_id
    stay; rows that repeat one belong to one group."""
    classes = near_duplicates(docs).filter("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    classes = stored(classes.filter("not kept or rows > 1"), "classes")
    single, repeated = docs.join(classes, "doc_id", "left_anti").select(*docs.columns), classes.filter("kept")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item and no passage of one, of at least `LEAST_WORDS` words."""
    overlaps = benchmark_overlaps(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    held = stored(overlaps.filter(F.col("matched") >= LEAST_WORDS).select("doc_id").distinct(), "held")
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the mix takes, with `copies`, the number of times each is to be read (a column of that
    name is replaced)."""
    docs = docs.drop("copies")
    taken = stored(mix_sources(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")), "taken")
    return docs.join(taken, docs.doc_id.eqNullSafe(taken.doc_id)).select(*[docs[c] for c in docs.columns], "copies")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies every stage to the documents; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

"""Benchmark passages in documents, found by spaced seeds.

A seed is a fixed mask over a window of consecutive words; words under a 0 are ignored, so a passage with
replaced words still shares seeds with its original. Seeds of benchmark items and of documents are joined by
hash. Each hit fixes how the item lies along the document, and there the words are compared one by one. Words
that were put in or left out shift the rest, so places a few words apart count together. Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.llm.tasks import stored

#: Masks over 9 words, 6 of which count.
MASKS = ("110101011", "111010011")
#: A document holds an item if this share of the item's words stand in place...
LEAST_OVERLAP = 0.5
#: ...or if this many do so densely, with no more than as many others between them: a passage of a long item.
PASSAGE = 50
#: Places of an item that lie at most this many words apart count together.
SHIFT = 10
#: Words of a document whose candidates are compared in one row.
STRETCH = 10_000


def _words(text: Column) -> Column:
    """The lower-cased words between white space; none for a null or blank text."""
    plain = F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(plain != "", F.split(plain, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def _seeds(words: DataFrame, *keys: str, short: Sequence[int] = ()) -> DataFrame:
    """`keys`, `at` and `seed`: one row per window and mask. A text shorter than the masks has one seed per
    mask, made of the words it has; longer texts get the same seeds from windows of each length in `short`.

    Shifted copies of the word array are zipped and exploded, so that the hashes are computed in generated code.
    """
    windows = F.greatest(F.size("words") - min([len(MASKS[0]), *short]) + 1, F.lit(1))
    counted = sorted({k for mask in MASKS for k, bit in enumerate(mask) if bit == "1"})
    shifted = F.arrays_zip(*[F.slice("words", k + 1, windows).alias(f"w{k}") for k in counted])
    spread = words.filter(F.size("words") > 0).select(*keys, F.posexplode(shifted).alias("at", "window"))
    # Two lengths can leave a mask with the same words; these are hashed once.
    masks = sorted({(n, mask[:length].rstrip("0")) for n, mask in enumerate(MASKS) for length in (len(mask), *short)})
    seeds = [F.xxhash64(F.lit(n), *[F.col(f"window.w{k}") for k in counted if mask[k : k + 1] == "1"]) for n, mask in masks]
    return spread.select(*keys, "at", F.explode(F.array(*seeds)).alias("seed"))


def _stretches(cuts: str, words: str) -> Column:
    """`start`, `n` and `stretch` for each of the `cuts`: the `n` words from `start` on, those that exist."""
    first = lambda cut: F.greatest(cut["start"], F.lit(0))
    stretch = lambda cut: F.slice(words, first(cut) + 1, F.greatest(cut["start"] + cut["n"] - first(cut), F.lit(0)))
    return F.transform(cuts, lambda cut: F.struct(cut["start"].alias("start"), cut["n"].alias("n"), stretch(cut).alias("stretch")))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_OVERLAP) -> DataFrame:
    """`doc_id`, `item_id`, `start` (word of the document where the item's first word stands or would stand),
    `matched` and `item_words` (words), `overlap` (their quotient): the best place of each item in each document
    that holds at least `least` of it, or a passage of it.

    Null and wordless texts hold nothing and are held by nothing. Items with equal texts are each reported;
    repeated rows count once. Rows without an id are left out. An item of a few words is found wherever these stand.
    """
    texts = documents.select("doc_id", F.col("text").cast("string")).filter("doc_id is not null")
    docs = texts.select("doc_id", _words(F.col("text")).alias("words"))
    items = stored(benchmark.select("item_id", _words(F.col("text")).alias("item")).filter("item_id is not null and size(item) > 0").distinct(), "items")
    # Items with one seed in common share a row, so that a common seed does not multiply the documents' rows.
    lengths = items.select(F.size("item").alias("n")).filter(F.col("n") < len(MASKS[0])).distinct()
    short = sorted(row.n for row in lengths.collect())
    wanted = _seeds(items.withColumnRenamed("item", "words"), "item_id", "words").select("item_id", F.col("words").alias("item"), F.col("at").alias("item_at"), "seed")
    known = wanted.select("seed").distinct()
    hits = stored(_seeds(docs, "doc_id", short=short).join(known, "seed").distinct(), "seed-hits")
    places = hits.join(wanted, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct()
    # Only documents with a hit are cut into words again, once for all items that lie in one part of them.
    lying = places.join(items.select("item_id", F.size("item").alias("n")).distinct(), "item_id")
    parts = lying.groupBy("doc_id", F.floor(F.col("start") / STRETCH)).agg(F.collect_set(F.struct("start", "n")).alias("cuts"))
    cut = parts.join(texts, "doc_id").select("doc_id", "cuts", _words(F.col("text")).alias("words")).select("doc_id", _stretches("cuts", "words").alias("cuts"))
    cuts = cut.select("doc_id", F.inline("cuts")).distinct()
    along = lying.join(cuts, ["doc_id", "start", "n"]).join(items, "item_id").filter(F.size("item") == F.col("n"))
    same = F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.get("stretch", k + F.least("start", F.lit(0))) == F.get("item", k))
    placed = along.select("doc_id", "item_id", "start", "n", same.alias("same"))
    close = Window.partitionBy("doc_id", "item_id", "n").orderBy("start").rangeBetween(-SHIFT, SHIFT)
    joint = placed.withColumn("joint", F.array_sort(F.array_distinct(F.flatten(F.collect_list("same").over(close)))))
    last = F.greatest(F.size("joint") - PASSAGE, F.lit(0))
    dense = F.exists(F.sequence(F.lit(0), last), lambda k: F.get("joint", k + PASSAGE - 1) - F.get("joint", k) < 2 * PASSAGE)
    matched = F.size("joint")
    held = joint.filter((matched >= least * F.col("n")) | ((matched >= PASSAGE) & dense))
    best = held.groupBy("doc_id", "item_id").agg(F.max(F.struct(matched.alias("matched"), F.size("same").alias("own"), -F.col("start"), "n")).alias("best"))
    return best.select(
        "doc_id", "item_id", (-F.col("best.col3")).alias("start"), F.col("best.matched").alias("matched"), F.col("best.n").alias("item_words"),
        (F.col("best.matched") / F.col("best.n")).alias("overlap"),
    )


def document_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_overlaps(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))

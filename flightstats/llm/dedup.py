"""Near-duplicate documents by min-max hashing.

Every document's set of word shingles is hashed once per permutation and both the smallest and the largest
value are kept, so half the hash evaluations give the same number of signature values. Bands of these values
find candidates; every link is confirmed on the full shingle sets. Steps:

1. Equal sets collapse to their smallest document before anything meets anything.
2. Each document is compared with the most popular member of its buckets. Little-edited originals are the most
   popular, so large groups of copies collapse in one comparison each.
3. Documents that share a bucket but not yet a component are compared in blocks of bounded size: by
   signature first, and the promising ones on their full sets. Pairs that fail never leave the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.graph import components
from flightstats.llm.tasks import map_slices, stored
from flightstats.llm.tokens import hashed_words, mixed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PERMUTATIONS = 150
BANDS, BAND_VALUES = 40, 5
#: A pair is confirmed on its full sets if its signatures agree in this share: 6 standard errors under 0.75.
SCREEN = 0.6
#: Texts are fetched for a document and its most popular neighbour if their signatures agree in this share.
LIKELY = 0.5
BLOCK = 1000

_U = np.uint64
_DRAWN = np.random.Generator(np.random.PCG64(7))
_FACTORS = (_DRAWN.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * 2 + 1)[:, None].astype(np.uint32)
_SHIFTS = _DRAWN.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)[:, None]
_STEP = _U(0xC2B2AE3D27D4EB4F)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles; the whole sequence for shorter texts, nothing
    for texts without words."""
    words = hashed_words(texts)
    n = len(words.hashes)
    rolled = np.zeros(n, dtype=_U)
    for k in range(size):
        rolled[: max(n - k, 0)] = rolled[: max(n - k, 0)] * _STEP + words.hashes[k:]
    rolled = mixed(rolled)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(rolled[start : end - size + 1]))
        else:
            whole = _U(end - start)
            for word in words.hashes[start:end]:
                whole = (np.array([whole]) * _STEP + word)[0]
            sets.append(mixed(np.array([whole] * (end > start), dtype=_U)))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of every permutation, side by side."""
    keys = (shingles >> _U(32)).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for at in range(0, len(keys), 4096):
        values = _FACTORS * keys[at : at + 4096] + _SHIFTS
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def _signed(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = shingle_sets(batch.column("text"))
    values = np.array([signature(s) for s in sets], dtype=np.uint32).reshape(len(sets), -1)
    wide = values[:, : BANDS * BAND_VALUES].reshape(len(sets), BANDS, BAND_VALUES).astype(_U)
    keys = np.arange(BANDS, dtype=_U)[None] + _U(1)
    for k in range(BAND_VALUES):
        keys = mixed(keys * _STEP + wide[:, :, k])
    keys = keys.view(np.int64)
    offsets = np.concatenate(([0], np.cumsum([BANDS if len(s) else 0 for s in sets]))).astype(np.int32)
    keys = keys[[len(s) > 0 for s in sets]].ravel()
    short = mixed(values.astype(_U)).astype(np.uint8)
    digest = [[s.sum(dtype=_U), mixed(s * _STEP).sum(dtype=_U)] for s in sets]
    digest = np.array(digest, dtype=_U).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)), pa.array([row.tobytes() for row in short], pa.binary())],
        ["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "signature"],
    )


def _similar(one: np.ndarray, two: np.ndarray) -> bool:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both > 0 and 100 * both >= SIMILARITY_PERCENT * (len(one) + len(two) - both)


def _linked(batch: pa.RecordBatch) -> pa.RecordBatch:
    keep = [_similar(one, two) for one, two in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")))]
    return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _likely(batch: pa.RecordBatch) -> pa.RecordBatch:
    one, two = (np.array([np.frombuffer(s, np.uint8) for s in batch.column(c).to_pylist()]) for c in ("signature_a", "signature_b"))
    return batch.select(["a", "b"]).filter(pa.array((one == two).mean(axis=1) >= LIKELY))


def likely(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs `a`, `b` whose signatures do not rule out a link."""
    of = lambda c: signed.select(F.col("doc_id").alias(c), F.col("signature").alias(f"signature_{c}"))
    return map_slices(pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "signature_a", "signature_b"), _likely, "a long, b long").distinct()


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs `a`, `b` whose full shingle sets are similar enough."""
    texts = documents.select("doc_id", "text")
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_slices(with_both.select("a", "b", "text_a", "text_b"), _linked, "a long, b long")


def _links_across(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different components in one pair of blocks: signatures choose the pairs to compare, full
    sets decide. One link of a document to another component is enough."""
    values = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(len(rows), -1)
    ids, component, block = (rows[c].to_numpy() for c in ("node", "component", "block"))
    sets, apart = shingle_sets(pa.array(rows["text"], pa.string())), rows["one"].iloc[0] != rows["other"].iloc[0]
    _, place, size = np.unique(component, return_inverse=True, return_counts=True)
    largest, found = size.argmax(), []
    for i in np.flatnonzero(place != largest):
        # Each pair once: members of the largest component come only as partners.
        near = np.flatnonzero((place == largest) | ((place != place[i]) & (np.arange(len(ids)) > i)))
        near = near[block[near] != block[i]] if apart else near
        agreement, linked = (values[near] == values[i]).mean(axis=1), set()
        for k in np.argsort(-agreement)[: (agreement >= SCREEN).sum()]:
            j = near[k]
            if place[j] not in linked and _similar(sets[i], sets[j]):
                linked.add(place[j])
                found.append((ids[i], ids[j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` for every row of `documents` (`doc_id`, `text`).

    Two documents are linked if their sets of distinct 5-word shingles (A-Z lower-cased) have a similarity of
    at least 0.75; `component_id` is the smallest doc_id reachable over links, and `kept` marks that document.
    A text of fewer words is one shingle; null and wordless texts have none and stay alone. Rows that repeat a
    doc_id share its component; a null doc_id gives a null component and is kept. Other columns are ignored.
    """
    signed = stored(map_slices(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), _signed,
        "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, signature binary"), "signatures")
    full = signed.filter("n_shingles > 0 and doc_id is not null")
    equal = ["digest_a", "digest_b", "n_shingles"]
    # Short tables are stored before they meet long ones: Spark then knows their size and need not shuffle texts.
    first = stored(full.groupBy(*equal).agg(F.min("doc_id").alias("first_id")), "originals")
    copies = full.join(first, equal).select("doc_id", "first_id").distinct()
    own = full.join(first.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    entries = own.select("doc_id", F.explode("bands").alias("bucket"))
    crowds = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    crowded = stored(entries.join(crowds, "bucket"), "buckets")
    fame = crowded.groupBy("doc_id").agg(F.sum("members").alias("fame"))
    ranked = crowded.join(fame, "doc_id").select("bucket", "doc_id", F.struct("fame", -F.col("doc_id")).alias("rank"))
    leaders = ranked.groupBy("bucket").agg(F.max("rank").alias("leader"))
    stars = stored(
        crowded.join(leaders, "bucket").groupBy("doc_id", "leader").count().select(F.col("doc_id").alias("a"), "leader", (-F.col("leader.col2")).alias("b")).filter("a <> b"),
        "stars",
    )
    best = stored(stars.groupBy("a").agg((-F.max("leader")["col2"]).alias("b")), "best")
    links = stored(confirmed(stored(likely(best, own), "likely"), documents), "links")

    # Candidates of different components, in blocks of bounded size.
    clusters = components(stars).select("node", F.col("component").alias("cluster"))
    joined = components(links)
    members = clusters.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ones = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    opened = stored(
        members.join(open_ones, "cluster").select("cluster", "node", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")),
        "open",
    )
    placed = (
        opened.join(documents.select(F.col("doc_id").alias("node"), "text"), "node")
        .join(own.join(opened.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("node"), "signature").dropDuplicates(["node"]), "node")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", "node", "component", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "signature", "text")
    )
    more = placed.groupBy("cluster", "one", "other").applyInPandas(_links_across, "a long, b long")

    same = copies.filter("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = components(links.unionByName(more).unionByName(same)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))

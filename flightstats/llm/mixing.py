"""Mixing sources to target weights by pivotal rounding.

A source's target divided by its size is the expected number of copies of each of its documents. The whole part
is certain; the fractional parts are settled in pairs: words move at random from one share to another until one
of them is none or a full copy. The longest document comes first, and its partner is the common share of all shorter
ones, so these make up for every long document that is drawn or left out. Each step keeps the number of words.
Blocks of documents are settled in parallel, each leaves its shortest one open, and these meet again in the next
level of a reduction tree. The last level is drawn several times; the draw nearest to the target counts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.llm.tasks import map_slices, stored
from flightstats.llm.tokens import word_counts

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 1000
#: Draws of the last level, of which the one nearest to the target counts.
DRAWS = 32


def settle(sizes: np.ndarray, shares: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Settles the shares at 0 or 1, keeping the sum of share times size. `sizes` must fall; the last share stays
    open, as does that of a document which all shorter ones together cannot make up for. Equal shares, as all
    documents of a source have at first, are each document's chance to be taken; unequal ones hold in sum."""
    shares = shares.astype(float)
    undecided = np.flatnonzero((shares > 0) & (shares < 1) & (sizes > 0))
    size, share = sizes[undecided].astype(float), shares[undecided]
    # Words of all shorter documents, and how many of them are taken so far.
    words, wanted = (np.append(np.cumsum(x[::-1])[::-1][1:], 0) for x in (size, size * share))
    draws = random.random(len(size))
    # The shares of documents not yet met have all become `scale * share + shift`.
    scale, shift = 1.0, 0.0
    for k in range(len(size)):
        one, taken = scale * share[k] + shift, scale * wanted[k] + shift * words[k]
        free = words[k] - taken
        up, down = min((1 - one) * size[k], taken), min(one * size[k], free)
        if min(up, down) <= 0:
            pass  # Shorter ones are all settled: nothing can move both ways.
        elif draws[k] * (up + down) < down:
            one, left = one + up / size[k], 1 - up / taken
            scale, shift = scale * left, shift * left
        else:
            one, left = one - down / size[k], 1 - down / free
            scale, shift = scale * left, 1 - (1 - shift) * left
        shares[undecided[k]] = one
    near = np.round(shares)
    return np.where(np.abs(shares - near) < 1e-9, near, shares)


def _settled(level: int, final: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=False, kind="stable")
        source = rows["source"].iloc[0]
        seed = [level, int(rows["block"].iloc[0]), 0 if source is None else 1 + zlib.crc32(source.encode())]
        random = np.random.default_rng(seed)
        sizes, wanted = rows["size"].to_numpy(), rows["share"].to_numpy()
        if final:
            draws = [(random.random(len(sizes)) < settle(sizes, wanted, random)).astype(float) for _ in range(DRAWS)]
            shares = min(draws, key=lambda drawn: abs(((drawn - wanted) * sizes).sum()))
        else:
            shares = settle(sizes, wanted, random)
        return rows.assign(share=shares, block=rows["block"] // BLOCK)

    return run


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """`source`, `documents`, `source_size`, `target` (words). The weights go to the sources in code point
    order, null last, over and over, and share the words of all sources; no target exceeds `most` times its
    source, and what is left over is shared by weight among the others. One row per source is ranked in one
    task: the table must be one of sources, not of documents."""
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place)).withColumn("cap", most * F.col("source_size"))
    # Sources fill up in the order of cap to weight; `level` is what a weight of one gets once those before are full.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    levels = weighed.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "source", "level"))).over(everyone)["level"]
    target = F.when(F.col("full"), F.col("cap")).otherwise(shared * F.col("weight")).cast("double")
    return levels.select("source", "documents", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """`doc_id`, `source`, `size` (words), `source_size`, `target`, `copies` and `taken` (copies times size) for
    every row of `documents` (`doc_id`, `source`, `text`).

    Null and wordless texts have size 0 and no copies; a null source is a source of its own. Repeated rows are
    settled one by one. The same rows give the same mix.
    """

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column("size", pa.array(word_counts(batch.column("text")), pa.int64()))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    sizes = stored(map_slices(rows, counted, "doc_id long, source string, size long"), "sizes")
    targets = stored(source_targets(sizes, weights, most), "targets")
    blocks = F.ceil(F.col("documents") / BLOCK)
    expected = F.least(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)), F.lit(float(most)))
    whole = F.floor(expected + 1e-9)
    started = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).select(
        "doc_id", sizes.source, "size", "source_size", "target", whole.alias("whole"), F.greatest(expected - whole, F.lit(0.0)).alias("share"),
        F.pmod(F.xxhash64("doc_id"), blocks).alias("block"),
    )
    left = (targets.agg(F.max(blocks)).first()[0] or 1)
    parts, level, undecided = [], 0, (F.col("share") > 0) & (F.col("share") < 1) & (F.col("size") > 0)
    schema = started.schema
    while True:
        started = stored(started.groupBy("source", "block").applyInPandas(_settled(level, left <= 1), schema), "settled")
        parts.append(started.filter(~undecided))
        if left <= 1:
            break
        started, left, level = started.filter(undecided), -(-left // BLOCK), level + 1
    done = parts[0]
    for part in parts[1:]:
        done = done.unionByName(part)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("share").cast("long")).otherwise(0)
    return done.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))

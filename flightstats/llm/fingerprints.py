"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius.

Every distinct word votes on 64 signed bits with the bits of its hash, with a weight that grows with the
logarithm of its count. Texts that share most of their words get fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightstats.llm.tasks import map_slices
from flightstats.llm.tokens import hashed_words

BITS = 64


def simhashes(texts: pa.Array) -> np.ndarray:
    """The fingerprint of every text as a signed 64-bit number; 0 for null and wordless texts."""
    words, found = hashed_words(texts), np.zeros(len(texts), dtype=np.int64)
    for k, (start, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if end > start:
            terms, counts = np.unique(words.hashes[start:end], return_counts=True)
            weights, votes = (1 + np.log(counts)).astype(np.float32), np.zeros(BITS)
            for at in range(0, len(terms), 4096):
                bits = np.unpackbits(terms[at : at + 4096].view(np.uint8)).reshape(-1, BITS)
                votes += weights[at : at + 4096] @ bits.astype(np.float32)
            found[k] = np.packbits(2 * votes > weights.sum()).view(np.int64)[0]
    return found


def with_fingerprint(table: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The table with the fingerprint (long) of the column `text` in a column `name`, replaced if it exists."""
    table = table.drop(name)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in table.schema)}, `{name}` bigint"
    return map_slices(table, lambda batch: batch.append_column(name, pa.array(simhashes(batch.column(text)))), schema)


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def within_radius(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs `a` < `b` of different values of the column `fingerprint` that differ in at most `radius` bits.

    The bits are cut into `radius` + 2 blocks. Two such fingerprints agree in at least two blocks, so a table
    per pair of blocks, keyed by their bits, brings them together. Equal fingerprints count once; nulls are
    left out.
    """
    blocks = radius + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in (one | two for one, two in combinations(masks, 2))]
    different = fingerprints.select("fingerprint").filter("fingerprint is not null").distinct()
    keys = F.array(*[F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
    tables = different.select("fingerprint", F.explode(keys).alias("key"))
    left, right = tables.withColumnRenamed("fingerprint", "a"), tables.withColumnRenamed("fingerprint", "b")
    near = left.join(right, "key").filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
    return near.select("a", "b").distinct()

"""Spelling variants: words of a corpus that differ by one letter, and the frequent spelling behind each rare one.

The dictionary's words form two tries, one from their beginnings and one from their ends. Every node gets a number, so
a word without its letter i is the pair (node of what precedes, node of what follows), and so is a word cut in two.
Words that share such a pair are neighbours: two pairs without a letter differ by a replaced letter, a pair without
one and a whole word by an inserted letter. At most one word for each letter of the alphabet shares a pair.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.llm.tasks import stored

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT, TIMES = 7, 2, 10
#: Words whose trie one task numbers, and pairs that one task compares.
PART_WORDS, PART_PAIRS = 50_000, 1_000_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WITHOUT, _WITHOUT_FIRST, _WHOLE = 0, 1, 2


def long_words(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """`doc_id` and `word` for every run of letters of `text` with `least_length` letters or more, A-Z in lower case.
    Null texts have none."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"([{LETTERS}]{{{least_length},}})"))
    word = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _CAPITALS, _CAPITALS.lower())).otherwise(F.col("word"))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", word)


class Numbering:
    """Numbers for the nodes of one trie whose sorted words are spread over parts.

    A node that two parts share is a beginning of the later part's first word. Those are numbered beforehand; all
    others belong to one part, which numbers them itself.
    """

    def __init__(self, first_words: list[str]) -> None:
        shared = sorted({word[:n] for word in [*first_words, ""] for n in range(len(word) + 1)})
        self.shared = {beginning: number for number, beginning in enumerate(shared)}

    def paths(self, words: list[str], part: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes from the root to each of a part's sorted words, end to end, and where each path begins."""
        new, path, previous, nodes, ends = (part + 1) << 40, [self.shared[""]], "", [], [0]
        for word in words:
            del path[len(commonprefix((previous, word))) + 1 :]
            for n in range(len(path), len(word) + 1):
                known = self.shared.get(word[:n])
                path.append(new if known is None else known)
                new += known is None
            nodes += path
            ends.append(len(nodes))
            previous = word
        return np.array(nodes, np.int64), np.array(ends, np.int64)


def _in_parts(words: DataFrame, key: str, label: str) -> tuple[DataFrame, Numbering]:
    """The words in parts that follow each other in the order of `key`, and the numbering of their trie."""
    parts = -(-words.count() // PART_WORDS) or 1
    placed = stored(words.repartitionByRange(parts, key).withColumn("part", F.spark_partition_id()), label)
    return placed, Numbering([row.first for row in placed.groupBy("part").agg(F.min(key).alias("first")).collect()])


def _sorted(rows: pa.Table, key: str) -> pa.Table:
    # Python orders strings by code point.
    keys = rows.column(key).to_pylist()
    return rows.take(pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64()))


def word_pairs(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `words` (`word`, `n`, all different) with an `id` in code-point order, and all their node pairs."""
    placed, beginnings = _in_parts(words, "word", "beginnings")

    def forwards(rows: pa.Table) -> pa.Table:
        rows, part = _sorted(rows, "word"), rows.column("part")[0].as_py()
        nodes, ends = beginnings.paths(rows.column("word").to_pylist(), part)
        ids = pa.array(np.arange(len(rows)) + (part << 40))
        return pa.table({"id": ids, "word": rows.column("word"), "n": rows.column("n"), "nodes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes))})

    numbered = stored(placed.groupBy("part").applyInArrow(forwards, "id long, word string, n long, nodes array<long>"), "numbered")
    turned, endings = _in_parts(numbered.withColumn("turned", F.reverse("word")).drop("word"), "turned", "endings")

    def backwards(rows: pa.Table) -> pa.Table:
        rows, part = _sorted(rows, "turned"), rows.column("part")[0].as_py()
        texts = rows.column("turned").to_pylist()
        after, ends = endings.paths(texts, part)
        before = rows.column("nodes").combine_chunks().flatten().to_numpy()
        sizes = np.diff(ends)
        word, place = np.repeat(np.arange(len(texts)), sizes), np.arange(len(after)) - np.repeat(ends[:-1], sizes)
        # `after` holds endings by length, `before` beginnings by length: turn one around to meet the other.
        rest = after[ends[1:][word] - 1 - place]
        inner = np.flatnonzero(place < sizes[word] - 1)
        letters = np.frombuffer("".join(text[::-1] + "\0" for text in texts).encode("utf-32-le"), np.uint32)
        first = letters != np.concatenate(([0], letters[:-1]))
        role = np.where(first[inner], _WITHOUT_FIRST, _WITHOUT)
        owner = np.concatenate([word, word[inner]])
        ids, counts = rows.column("id").to_numpy(), rows.column("n").to_numpy()
        return pa.table({
            "prefix": np.concatenate([before, before[inner]]), "suffix": np.concatenate([rest, rest[inner + 1]]),
            "role": np.concatenate([np.full(len(word), _WHOLE), role]).astype(np.int8), "id": ids[owner], "n": counts[owner],
        })

    pairs = turned.groupBy("part").applyInArrow(backwards, "prefix long, suffix long, role byte, id long, n long")
    return numbered.drop("nodes"), pairs


def _neighbours(rows: pa.Table) -> pa.Table:
    """For each word of each pair that several words share: how many of them are near it, and the most frequent."""
    prefix, suffix, role, ids, n = (rows.column(name).to_numpy() for name in ("prefix", "suffix", "role", "id", "n"))
    order = np.lexsort((ids, -n, role == _WHOLE, suffix, prefix))
    prefix, suffix, role, ids, n = (column[order] for column in (prefix, suffix, role, ids, n))
    new = np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1])))
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(ids))
    group = np.cumsum(new) - 1
    whole = role == _WHOLE
    last = end[group] - 1
    # Words without a letter, against each other: the first of them, or the second for the first itself.
    at = np.arange(len(ids))
    letters = end[group] - begin[group] - whole[last]
    replaced = np.flatnonzero(~whole & (letters > 1))
    best = begin[group[replaced]] + (at[replaced] == begin[group[replaced]])
    # Words without a letter against the whole word of their pair; of equal neighbouring letters only the first counts.
    longer = np.flatnonzero((role == _WITHOUT_FIRST) & whole[last])
    leading = longer[np.diff(group[longer], prepend=-1) != 0]
    shorter, number = last[leading], np.bincount(group[longer], minlength=len(begin))[group[leading]]
    one = np.concatenate([replaced, longer, shorter])
    other = np.concatenate([best, last[longer], leading])
    near = np.concatenate([letters[replaced] - 1, np.ones(len(longer), np.int64), number])
    return pa.table({"id": ids[one], "n_near": near.astype(np.int64), "form_n": n[other], "form": ids[other]})


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """`word`, `n`, `n_near`, `form`, `form_n` and `root` for the different words of `words` (`word`, a row for each
    occurrence) that have `least_length` letters and occur `least_count` times at least.

    Near words differ by one inserted, deleted or replaced letter; `n_near` counts them. `form` is the near word with
    the greatest count `form_n` (of equals the first by code point) if that is `times` the word's own or more, else
    null. `root` is where the forms of forms end, the word itself without one. Null words are left out.
    """
    long = words.select(F.col("word").cast("string")).filter(F.length("word") >= least_length)
    counted = stored(long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count), "dictionary")
    known, pairs = word_pairs(counted)
    pairs = stored(pairs, "pairs")
    buckets = -(-pairs.count() // PART_PAIRS) or 1
    dealt = pairs.groupBy(F.pmod(F.xxhash64("prefix", "suffix"), F.lit(buckets)).alias("bucket"))
    near = dealt.applyInArrow(_neighbours, "id long, n_near long, form_n long, form long")
    best = F.max(F.struct("form_n", (-F.col("form")).alias("back"))).alias("best")
    found = known.join(near.groupBy("id").agg(F.sum("n_near").alias("n_near"), best), "id", "left")
    frequent = F.col("best.form_n") >= times * F.col("n")
    found = found.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.back")).alias("form"), F.when(frequent, F.col("best.form_n")).alias("form_n"))
    found = stored(found, "forms")
    # Forms grow `times` as frequent with each step, so the way to the last one is short, and each round doubles it.
    roots, moving = stored(found.filter("form is not null").select("id", F.col("form").alias("root")), "roots"), True
    while moving:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moving, roots = not roots.filter("moved").isEmpty(), roots.drop("moved")
    named = lambda name: known.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    joined = found.join(roots, "id", "left").join(named("form"), "form", "left").join(named("root"), "root", "left")
    return joined.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")

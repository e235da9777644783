"""Scoring texts with a bigram model kept in Elias-Fano tries.

The model is cut into shards by the predicted word, so neither the counts nor the texts ever meet in one place.
Within a shard, the trie's first level has its words, the second the words seen before each. Sorted children
are Elias-Fano coded: low bits side by side, high bits as a unary bitmap that doubles as the parents' pointers.
Smoothed probabilities are quantised to 16 bits. The levels lie in a memory-mapped file.

With the count c(h w) of a pair, c(h) of its first word and the unigram probability p(w),
    p(w | h) = (c(h w) + m p(w)) / (c(h) + m),   so   log p(w | h) = log(c(h w) / m + p(w)) + log(m / (c(h) + m)).
The first term needs only the shard of w and the second only that of h. Each occurrence of a word is therefore
looked up once, for its two roles together.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.tasks import PIECE_BYTES, map_slices, slices, stored
from flightstats.llm.tokens import hashed_words, mixed

PRIOR = 50.0
#: A shard's trie and scores take some 60 bytes a token at once.
SHARD_TOKENS = 1_000_000
#: A task works through up to `TASK_SHARDS` shards and adds up what they say of a document, for `HELD_DOCUMENTS` at a
#: time. There are `LEAST_TASKS` of them at least, so the rows they pass on grow with the documents.
TASK_SHARDS, LEAST_TASKS, HELD_DOCUMENTS = 16, 12, 1_000_000
START, END = np.uint64(1), np.uint64(2)
#: Words with this share of the training text are spread over shards; there can be 10,000 of them at most.
FREQUENT = 1e-4


class Trie:
    """Words, and for each the sorted 32-bit hashes of the words seen before it with a value."""

    def __init__(self, n_words: int, keys: np.ndarray, values: np.ndarray) -> None:
        """`keys`: sorted, the word's index in the high and the hash before it in the low 32 bits."""
        parents = (keys >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(len(keys) + n_words, dtype=bool)
        bits[np.arange(len(keys)) + parents] = True
        self.low, self.step = float(values.min(initial=0)), float(np.ptp(values) if len(values) else 0) / 65535 or 1.0
        parts = [keys.astype(np.uint32), np.round((values - self.low) / self.step).astype(np.uint16), np.packbits(bits)]
        self._file = tempfile.TemporaryFile()
        for part in parts:
            self._file.write(part.tobytes())
        self._file.flush()
        at, self.levels = 0, []
        for part in parts:
            self.levels.append(np.memmap(self._file, part.dtype, "r", at, part.shape) if part.size else part)
            at += part.nbytes
        # The k-th zero of the bitmap ends the children of word k.
        ends = np.flatnonzero(np.unpackbits(self.levels[2], count=len(bits)) == 0) - np.arange(n_words)
        self.pointers = np.concatenate(([0], ends))

    def find(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair is known, and its value: the successor of `before` among the word's children."""
        low, end = self.pointers[words], self.pointers[words + 1]
        high, children = end.copy(), self.levels[0]
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = np.minimum((low + high) // 2, max(len(children) - 1, 0))
            less = (low < high) & (children[middle] < before)
            low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
        place = np.minimum(low, max(len(children) - 1, 0))
        known = (low < end) & (children[place] == before) if len(children) else np.zeros(len(words), bool)
        return known, self.low + self.step * (self.levels[1][place] if len(children) else np.zeros(len(words)))


class Corpus(NamedTuple):
    """What every shard needs to know of the whole training text. `words` counts the different ones. `frequent` has the words whose occurrences are
    spread over shards, sorted, with their counts."""

    tokens: int
    documents: int
    words: int
    shards: int
    frequent: np.ndarray
    counts: np.ndarray


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and end, the 32-bit hash of what stands before each, and the text's place."""
    words = hashed_words(batch.column("text"))
    n = len(words.first) - 1
    found = np.insert(words.hashes | np.uint64(4), words.first[1:], END)
    first = words.first[:-1] + np.arange(n)
    before = np.concatenate(([START], found[:-1])) if n else found
    before[first] = START
    return found, (mixed(before) >> np.uint64(32)).astype(np.uint32), np.repeat(np.arange(n), np.diff(words.first) + 1)


def _training(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("training").to_pylist(), dtype=bool)


def survey(texts: DataFrame) -> Corpus:
    """Counts the training text and its different words, and finds the frequent ones."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, _, owner = _tokens(batch)
        training = _training(batch)
        found, counts = np.unique(words[training[owner]], return_counts=True)
        names = np.concatenate([np.arange(3), found.view(np.int64)])
        numbers = np.concatenate([[len(words), counts.sum(), training.sum()], counts]).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(names)) < 3), pa.array(names), pa.array(numbers)], ["total", "word", "n"])

    counted = stored(map_slices(texts, run, "total boolean, word long, n long").groupBy("total", "word").agg(F.sum("n").alias("n")), "words")
    totals = {row.word: row.n for row in counted.filter("total").collect()}
    everything, tokens, documents = (totals.get(k, 0) for k in range(3))
    words = counted.filter(~F.col("total"))
    frequent = words.filter(F.col("n") >= FREQUENT * tokens).collect()
    names, counts = np.array([row.word for row in frequent], dtype=np.int64).view(np.uint64), np.array([row.n for row in frequent], dtype=np.int64)
    order = np.argsort(names)
    return Corpus(tokens, documents, words.count(), max(LEAST_TASKS, -(-everything // SHARD_TOKENS)), names[order], counts[order])


def _among(sorted_names: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in a sorted list, and whether it is there."""
    if not len(sorted_names):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(sorted_names, words), len(sorted_names) - 1)
    return place, sorted_names[place] == words


def _pieces(corpus: Corpus):
    """Cuts texts into one row per shard: different words with their numbers, and for each occurrence the hash
    before it and the place of its text. Frequent words go to a shard drawn by the pair, others by the word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 4 * PIECE_BYTES)):
            words, before, owner = _tokens(batch)
            spread = _among(corpus.frequent, words)[1]
            shard = (mixed(words + np.where(spread, before, 0).astype(np.uint64)) % np.uint64(corpus.shards)).astype(np.int64)
            order = np.lexsort((words, shard))
            words, before, owner, shard = words[order], before[order], owner[order], shard[order]
            edges = np.searchsorted(shard, np.arange(corpus.shards + 1))
            ids, training = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64), _training(batch)
            rows = []
            for k in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[k], edges[k + 1])
                names, numbers = np.unique(words[part], return_counts=True)
                texts, places = np.unique(owner[part], return_inverse=True)
                rows.append((k, names.tobytes(), numbers.astype(np.uint32).tobytes(), before[part].tobytes(),
                             places.astype(np.uint32 if len(texts) > 65535 else np.uint16).tobytes(), ids[texts].tobytes(), training[texts].tobytes()))
            if rows:
                kinds = [pa.int64()] + [pa.binary()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], _PIECE)

    return run


_PIECE = ["shard", "words", "numbers", "before", "places", "ids", "training"]


def _scored(corpus: Corpus, prior: float):
    """Builds a shard's trie from its training texts and scores all its texts."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        join = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[name]])
        names, index = np.unique(join("words", np.uint64), return_inverse=True)
        word = np.repeat(index.astype(np.uint32), join("numbers", np.uint32))
        before, ids, training = join("before", np.uint32), join("ids", np.int64), join("training", bool)
        starts = np.concatenate(([0], np.cumsum([len(x) // 8 for x in rows["ids"]])))
        owner = np.concatenate([
            np.frombuffer(places, np.uint32 if len(texts) // 8 > 65535 else np.uint16) + np.uint32(start)
            for places, texts, start in zip(rows["places"], rows["ids"], starts)
        ])
        learn = training[owner]
        counts = np.bincount(word[learn], minlength=len(names))
        place, frequent = _among(corpus.frequent, names)
        counts = np.where(frequent, corpus.counts[place] if len(corpus.counts) else 0, counts)
        chance = (counts + 0.1) / (corpus.tokens + 0.1 * (corpus.words + 1))
        keys = (word.astype(np.uint64) << np.uint64(32)) | before
        pairs, seen = np.unique(keys[learn], return_counts=True)
        trie = Trie(len(names), pairs, np.log10(seen / prior + chance[(pairs >> np.uint64(32)).astype(np.int64)]))
        as_context = np.where(names == END, np.log10(prior / (corpus.documents + prior)), np.log10(prior / (counts + prior)))
        score = np.empty(len(word))
        for at in range(0, len(word), 1 << 18):
            part = slice(at, at + (1 << 18))
            known, value = trie.find(word[part], before[part])
            score[part] = np.where(known, value, np.log10(chance)[word[part]]) + as_context[word[part]]
        total = lambda x: np.bincount(owner, x, minlength=len(ids))
        found = pd.DataFrame({"doc_id": ids, "n_tokens": np.bincount(owner, minlength=len(ids)), "n_known": total((counts > 0)[word]).astype(np.int64),
                              "base": total(np.log10(counts + 0.1)[word]), "score": total(score)})
        return found.groupby("doc_id", as_index=False).sum()

    return run


def _added_up(corpus: Corpus, prior: float):
    """Scores a task's shards one after another, as they come in order, and adds up the documents' sums."""
    scored = _scored(corpus, prior)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting, shard = pd.DataFrame(), [], None

        def added() -> pd.DataFrame:
            return pd.concat([total, scored(pd.concat(waiting))]).groupby("doc_id", as_index=False).sum()

        for batch in batches:
            for number, rows in batch.groupby("shard"):
                if waiting and number != shard:
                    total, waiting = added(), []
                    if len(total) > HELD_DOCUMENTS:
                        yield total
                        total = pd.DataFrame()
                shard = number
                waiting.append(rows)
        if waiting:
            yield added()

    return run


def score_texts(texts: DataFrame, prior: float = PRIOR) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of every document of `texts`
    (`doc_id`, `text`, `training`), with a model of those marked as `training`.

    Tokens are the lower-cased words and an end. `n_known` counts those that the training texts have,
    `base_score` is the log10 probability by smoothed word counts, `score` that of the bigram model. A null text is
    empty and has its end only. Rows that repeat a doc_id are added up; rows without one are left out.
    """
    texts = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("training", F.lit(False)).alias("training"))
    texts = texts.filter("doc_id is not null")
    corpus = survey(texts)
    pieces = texts.mapInArrow(_pieces(corpus), "shard long, " + ", ".join(f"{n} binary" for n in _PIECE[1:]))
    tasks = max(LEAST_TASKS, -(-corpus.shards // TASK_SHARDS))
    dealt = pieces.repartitionById(tasks, (F.col("shard") % tasks).cast("int")).sortWithinPartitions("shard")
    parts = dealt.mapInPandas(_added_up(corpus, prior), "doc_id long, n_tokens long, n_known long, base double, score double")
    sums = stored(parts.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")]), "scores")
    normal = math.log10(corpus.tokens + 0.1 * (corpus.words + 1))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * normal).alias("base_score"), "score"
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The log-probability of every document, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return score_texts(documents.select("doc_id", "text", (~held_out).alias("training"))).withColumn("held_out", held_out)

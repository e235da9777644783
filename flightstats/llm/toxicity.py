"""Toxicity of texts, by bags of subwords.

A word's vector is the mean of the embeddings of its character sequences, the word's edges included, so an unseen
misspelling lies near the word it comes from. A linear softmax tells toxic words from others. Labels are of documents
only: at first every word of a document shares its label, then the most toxic words answer for their document.
Embeddings and softmax are trained together, in numpy, on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.tasks import map_slices

#: Toxic and clean labelled documents that the model learns from, and the characters taken of each.
TRAINING_TOXIC, TRAINING_CLEAN, TRAINING_CHARACTERS = 1500, 4500, 6000
#: Lengths of character sequences, word edges included, and how many different ones are told apart.
LENGTHS, BUCKETS = (3, 4, 5, 6), 1 << 16
DIMENSIONS, FIRST_STEPS, STEPS, BATCH = 8, 40, 100, 5000
#: The most toxic words of each training document are looked up again after so many steps.
RANKED_EVERY = 20
#: This many words answer for a document, its most toxic ones.
WORST = 3
TOXIC = 0.3

_U = np.uint32
_WORD = re.compile(r"[^\W_]+")
_LETTER = np.array([bool(_WORD.match(chr(c))) for c in range(0x10000)])
_PIECE = 1 << 20


class Model(NamedTuple):
    """Embeddings of character sequences (buckets x dimensions), and the softmax's weights and bias for the classes
    clean and toxic."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _sequences(text: str) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Where the words of a lower-cased text begin; for each length the buckets of all character sequences, and the
    number of the word of each."""
    letters = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), _U)
    inside = _LETTER.take(letters, mode="clip")
    begun = np.diff(inside.astype(np.int8), prepend=0) == 1
    word = np.cumsum(begun) - 1

    def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = signs = np.where(inside, letters, _U(1))
        between = inside
        for n in range(2, LENGTHS[-1] + 1):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> _U(15))) * _U(0x85EBCA6B) + signs[n - 1 :]
            # Edges stand at the ends of a sequence, never inside.
            between = between[1:-1] if n == 3 else between[:-1] & inside[n - 2 : -1] if n > 3 else between
            if n in LENGTHS:
                at = np.flatnonzero(between)
                yield ((hashes[at] * _U(0xC2B2AE35)) >> _U(16)).astype(np.int64) % BUCKETS, word[at + 1]

    return np.flatnonzero(begun) - 1, each()


def train(texts: list[str], toxic: list[int]) -> Model:
    """Trains a model on texts and their labels, 1 for toxic."""
    numbers: dict[str, int] = {}
    each = [sorted({numbers.setdefault(word, len(numbers)) for word in _WORD.findall(text.lower())}) for text in texts]
    word, text = np.array([k for found in each for k in found], np.int64), np.repeat(np.arange(len(each)), [len(found) for found in each])
    label = np.asarray(toxic)[text]
    # Words beyond the first 65,536 code points may fall apart: their parts share the number of the whole.
    starts, found = _sequences(" ".join(numbers))
    whole = np.searchsorted(np.cumsum([len(w) + 1 for w in numbers]), starts, "right")
    buckets, owner = (np.concatenate(parts) for parts in zip(*[(b, whole[w]) for b, w in found]))
    order = np.argsort(owner, kind="stable")
    buckets, sizes = buckets[order], np.bincount(owner, minlength=len(numbers))
    begin = np.cumsum(sizes) - sizes

    random = np.random.default_rng(1)
    shapes = [(BUCKETS, DIMENSIONS), (DIMENSIONS, 2), (2,)]
    weights = [random.normal(0, scale, shape).astype(np.float32) for shape, scale in zip(shapes, (0.1, 1, 0))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    everything = usable = np.flatnonzero(sizes[word] > 0)
    for step in range(1, FIRST_STEPS + STEPS + 1):
        embeddings, out, bias = weights
        if step > FIRST_STEPS and step % RANKED_EVERY == 1:
            margin = (embeddings @ (out[:, 1] - out[:, 0]))[buckets]
            toxicity = np.bincount(np.repeat(np.arange(len(sizes)), sizes), margin, len(sizes)) / np.maximum(sizes, 1)
            ranked = everything[np.lexsort((-toxicity[word[everything]], text[everything]))]
            place = np.arange(len(ranked)) - np.searchsorted(text[ranked], text[ranked])
            usable = ranked[place < WORST]
        chosen = random.choice(usable, BATCH)
        n = sizes[word[chosen]]
        row = np.repeat(np.arange(len(chosen)), n)
        bag = buckets[np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[word[chosen]], n)]
        vectors = np.add.reduceat(embeddings[bag], np.cumsum(n) - n) / n[:, None]
        error = vectors @ out + bias
        error = np.exp(error - error.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(chosen)), label[chosen]] -= 1
        error /= len(chosen)
        back = (error @ out.T / n[:, None])[row]
        to_embeddings = np.stack([np.bincount(bag, back[:, d], BUCKETS) for d in range(DIMENSIONS)], axis=1)
        for w, m, s, g in zip(weights, mean, square, [to_embeddings, vectors.T @ error, error.sum(axis=0)]):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Model(*weights)


def fit(documents: DataFrame, labels: DataFrame, toxic: int = TRAINING_TOXIC, clean: int = TRAINING_CLEAN) -> Model | None:
    """Learns from the texts of `documents` (`doc_id`, `text`) that `labels` (`doc_id`, `toxic`, 0 or 1) draws; None if
    a class has no text.

    The bounded sample of each class is drawn by a hash of `doc_id` from the labels alone, so no text moves but those
    drawn. At most `TRAINING_CHARACTERS` of each, from a place drawn alike, reach the driver. Rows without a label or
    doc_id teach nothing, repeated ones count once.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null").dropDuplicates(["doc_id"])
    drawn = lambda label, n: known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(n)
    sample = F.broadcast(drawn(1, toxic).unionByName(drawn(0, clean)))
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - TRAINING_CHARACTERS, F.lit(1))).cast("int") + 1
    pieces = documents.select("doc_id", F.substring("text", start, F.lit(TRAINING_CHARACTERS)).alias("piece")).join(sample, "doc_id")
    rows = pieces.groupBy("doc_id", "toxic").agg(F.max("piece").alias("piece")).orderBy("doc_id").collect()
    rows = [row for row in rows if _WORD.search(row.piece or "")]
    return train([row.piece for row in rows], [row.toxic for row in rows]) if len({row.toxic for row in rows}) == 2 else None


def _pieces(texts: list[str]) -> Iterator[tuple[str, np.ndarray]]:
    """The texts joined by spaces in pieces of about `_PIECE` characters, long ones cut between words, with the place of
    each text's end in the piece."""
    for number, text in enumerate(texts):
        begin = 0
        while begin < len(text):
            end = min(begin + _PIECE, len(text))
            if end < len(text):
                end = text.rfind(" ", begin, end) + 1 or end
            yield number, text[begin:end]
            begin = end


def scores(model: Model, texts: list[str]) -> np.ndarray:
    """The probability that each text is toxic: that of the mean log-odds of its most toxic words; 0 without a word."""
    margin, bias = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0]), float(model.bias[1] - model.bias[0])
    odds, owners, waiting, size = [np.empty(0)], [np.empty(0, np.int64)], [], 0

    def work() -> None:
        starts, found = _sequences(" ".join(piece for _, piece in waiting))
        total, count = np.zeros(len(starts)), np.zeros(len(starts))
        for buckets, word in found:
            total += np.bincount(word, margin[buckets], len(starts))
            count += np.bincount(word, minlength=len(starts))
        text = np.searchsorted(np.cumsum([len(piece) + 1 for _, piece in waiting]), starts, "right")
        odds.append(total / np.maximum(count, 1) + bias)
        owners.append(np.array([number for number, _ in waiting])[text])

    for number, piece in _pieces([text.lower() for text in texts]):
        waiting.append((number, piece))
        size += len(piece)
        if size >= _PIECE:
            work()
            waiting, size = [], 0
    if waiting:
        work()
    odds, owner = np.concatenate(odds), np.concatenate(owners)
    order = np.lexsort((-odds, owner))
    first = np.searchsorted(owner[order], np.arange(len(texts) + 1))
    chosen = np.arange(len(order)) - first[owner[order]] < WORST
    worst = np.bincount(owner[order][chosen], odds[order][chosen], len(texts)) / np.clip(np.diff(first), 1, WORST)
    return np.where(np.diff(first) > 0, 1 / (1 + np.exp(-np.clip(worst, -50, 50))), 0.0)


def with_toxicity(documents: DataFrame, model: Model | None, toxic: float = TOXIC) -> DataFrame:
    """`documents` with `score`, from 0 to 1, and `predicted`, 1 from a score of `toxic` on, else 0.

    Null texts and texts without a letter or digit have score 0, as has everything without a model. Columns of these
    two names are replaced; repeated rows are scored one by one.
    """
    documents = documents.drop("score", "predicted")
    if model is None:
        return documents.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = scores(model, [text or "" for text in batch.column("text").to_pylist()])
        return batch.append_column("score", pa.array(found)).append_column("predicted", pa.array(found >= toxic).cast(pa.int32()))

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in documents.schema)}, score double, predicted int"
    return map_slices(documents, run, schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    model = fit(documents, labels.filter(~held_out))
    return with_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")

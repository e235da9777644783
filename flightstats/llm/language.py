"""The language of documents, by a bidirectional gated recurrent network over bytes.

The network reads windows of the lower-cased UTF-8 text in both directions, labels every position, and the
positions' probabilities are averaged over the whole document. It is trained in numpy by backpropagation
through time on a bounded sample of labelled documents; the trained weights are a few kilobytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.llm.tasks import map_slices

UNKNOWN = "und"
#: Labelled documents of each language that the network learns from, and the characters taken of each.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS = 400, 256
HIDDEN, WINDOW, STEPS, BATCH = 8, 64, 150, 128


class Network(NamedTuple):
    """`tables[d]`: what a byte adds to the gates (256 x 3H); `recurrent[d]`: what the state adds (H x 3H);
    `out`, `bias`: both states to language scores. Direction 0 reads forwards. Gates: update, reset, new."""

    languages: list[str]
    tables: np.ndarray
    recurrent: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _read(net: Network, windows: np.ndarray, d: int, kept: list | None = None) -> np.ndarray:
    """States after each byte (time x H x batch) of one direction; `kept` gets what the way back needs."""
    n, half = HIDDEN, np.repeat([0.5, 0.5, 1], HIDDEN).astype(np.float32)[:, None]
    # A gate is 0.5 + 0.5 tanh(x / 2); the halves go into the weights.
    table, recurrent = np.ascontiguousarray(net.tables[d].T) * half, np.ascontiguousarray(net.recurrent[d].T) * half
    h, states = np.zeros((n, windows.shape[1]), np.float32), np.empty((len(windows), n, windows.shape[1]), np.float32)
    for t in range(len(windows)) if d == 0 else range(len(windows) - 1, -1, -1):
        x, u = table.take(windows[t], axis=1), recurrent @ h
        gates = np.tanh(x[: 2 * n] + u[: 2 * n])
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        new = np.tanh(x[2 * n :] + gates[n:] * u[2 * n :])
        if kept is not None:
            kept.append((t, h, gates[:n], gates[n:], new, u[2 * n :]))
        h = np.add(new, gates[:n] * (h - new), out=states[t])
    return states


def _probabilities(net: Network, both: np.ndarray) -> np.ndarray:
    """Softmax of the language scores (time x languages x batch)."""
    scores = np.matmul(net.out.T, both) + net.bias[:, None]
    np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def label_positions(net: Network, windows: np.ndarray) -> np.ndarray:
    """Language probabilities of every byte (time x languages x batch)."""
    return _probabilities(net, np.concatenate([_read(net, windows, d) for d in (0, 1)], axis=1))


def _gradients(net: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy over all positions, by backpropagation through time."""
    kept: tuple[list, list] = ([], [])
    both = np.concatenate([_read(net, windows, d, kept[d]) for d in (0, 1)], axis=1)
    error = _probabilities(net, both)
    error[:, labels, np.arange(len(labels))] -= 1
    error /= windows.size
    to_out = np.einsum("thb,tlb->hl", both, error)
    back = np.matmul(net.out, error)
    to_tables, to_recurrent, n = np.zeros_like(net.tables), np.zeros_like(net.recurrent), HIDDEN
    for d in (0, 1):
        carried = np.zeros((n, windows.shape[1]), np.float32)
        for t, h, z, r, new, u in reversed(kept[d]):
            g = carried + back[t, d * n : (d + 1) * n]
            g_new = g * (1 - z) * (1 - new * new)
            g_gates = np.concatenate([g * (h - new) * z * (1 - z), g_new * u * r * (1 - r)])
            g_state = np.concatenate([g_gates, g_new * r])
            np.add.at(to_tables[d], windows[t], np.concatenate([g_gates, g_new]).T)
            to_recurrent[d] += h @ g_state.T
            carried = g * z + net.recurrent[d] @ g_state
    return [to_tables, to_recurrent, to_out, error.sum(axis=(0, 2))]


def train(texts: list[str], languages: list[str], steps: int = STEPS) -> Network:
    """Trains a network on texts and their languages."""
    names, labels = np.unique(languages, return_inverse=True)
    cut = [(np.frombuffer(text.lower().encode(), np.uint8), label) for text, label in zip(texts, labels)]
    windows = [(data[at : at + WINDOW], label) for data, label in cut for at in range(0, len(data), WINDOW)]
    padded = np.array([np.pad(data, (0, WINDOW - len(data)), constant_values=0x20) for data, _ in windows], dtype=np.uint8)
    labels = np.array([label for _, label in windows])
    random = np.random.default_rng(1)
    shapes = [(2, 256, 3 * HIDDEN), (2, HIDDEN, 3 * HIDDEN), (2 * HIDDEN, len(names)), (len(names),)]
    weights = [random.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_label = [np.flatnonzero(labels == k) for k in range(len(names))]
    for step in range(1, steps + 1):
        # Languages take turns, however many examples each has.
        chosen = np.array([random.choice(by_label[k % len(names)]) for k in range(BATCH)])
        found = _gradients(Network([], *weights), padded[chosen].T, labels[chosen])
        for w, m, s, g in zip(weights, mean, square, found):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.03 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Network(names.tolist(), *weights)


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Network | None:
    """Learns from `text` and `lang` of a sample of `documents` rows per language; None without any.

    The sample is drawn by a hash of the text and of `doc_id`; only a short piece of each text, from a place
    drawn alike, reaches the driver.
    """
    known = labelled.select("doc_id", "text", "lang").filter("lang is not null and text rlike '\\\\p{L}'")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # Four times the rows needed pass the first filter, so the ranking sees few rows of a large language.
    likely = known.join(F.broadcast(counts), "lang").filter(drawn < (1 << 30) * 4.0 * documents / F.col("n"))
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - TRAINING_CHARACTERS, F.lit(1))).cast("int") + 1
    pieces = likely.select("lang", drawn.alias("drawn"), F.substring("text", start, F.lit(TRAINING_CHARACTERS)).alias("piece"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "piece"))
    rows = pieces.withColumn("place", place).filter(F.col("place") <= documents).orderBy("lang", "place").collect()
    return train([row.piece for row in rows], [row.lang for row in rows]) if rows else None


def _pooled(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities of each text's positions."""
    total = np.zeros((len(texts), len(net.languages)))
    lengths = np.array([len(t) for t in texts])
    counts = -(-lengths // WINDOW)
    data = np.frombuffer(b"".join(t.ljust(c * WINDOW) for t, c in zip(texts, counts.tolist())), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    inside = WINDOW - np.where(np.diff(owner, append=-1) != 0, (counts * WINDOW - lengths)[owner], 0)
    for at in range(0, len(data), 1024):
        probabilities = label_positions(net, np.ascontiguousarray(data[at : at + 1024].T))
        probabilities *= (np.arange(WINDOW)[:, None] < inside[at : at + 1024])[:, None]
        np.add.at(total, owner[at : at + 1024], probabilities.sum(axis=0).T)
    return total / np.maximum(lengths, 1)[:, None]


def identify(documents: DataFrame, net: Network | None) -> DataFrame:
    """`documents` with `lang_pred` and `score`, the mean probability of that language over all positions.

    Null texts and texts without a letter are `und` with score 0, as is everything if no network was trained.
    Columns of these two names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    if net is None:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in documents.schema)}, lang_pred string, score double"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lowered = [(text or "").lower() for text in batch.column("text").to_pylist()]
        means = _pooled(net, [text.encode() for text in lowered])
        letters = [any(map(str.isalpha, text)) for text in lowered]
        names = [net.languages[k] if some else UNKNOWN for k, some in zip(means.argmax(axis=1), letters)]
        scores = np.where(letters, np.minimum(means.max(axis=1), 1), 0.0)
        return batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores, pa.float64()))

    return map_slices(documents, run, schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    net = fit(documents.filter(~held_out))
    return identify(documents.select("doc_id", held_out, "text"), net).drop("text")

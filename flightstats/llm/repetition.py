"""Periodic runs of words, found on a grammar of the texts.

Re-Pair rewrites the words of many texts together: a pair of neighbouring symbols becomes a new symbol, frequent pairs
first, until one symbol stands for each text. A run lies across the middle of exactly one smallest symbol, so each
symbol is searched once for runs across its middle, wherever and however often it stands in the texts. What is found
is copied to all places of the symbol, and pieces of a run that smaller symbols hold are merged into it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.llm.tasks import map_slices

#: A run repeats its period this often and has this many words at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6
_U, _SPREAD, _HASH = np.uint64, 0x9E3779B1, np.uint64(0xFFFFFFFF << 32)


class Grammar(NamedTuple):
    """For each rule the first place of its expansion (start, middle, end), and every place of every rule."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    rules: np.ndarray
    places: np.ndarray


class Runs(NamedTuple):
    """Places `start` to `end` (exclusive) with their smallest period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def grammar(words: np.ndarray, first: np.ndarray) -> Grammar:
    """The rules that rewrite each text to one symbol. `words`: numbers from 0; `first`: where texts begin, and the end.

    A round replaces every pair that is more frequent than the two it overlaps. Frequencies count by powers of two and
    ties fall by a fixed shuffle, so that the number of rounds grows with the logarithm of the texts.
    """
    symbols, places = words.astype(np.int64), np.arange(len(words))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    known, found, nodes = int(words.max(initial=0)) + 1, [], []
    rules = 0
    while (inside := text[1:] == text[:-1]).any():
        _, pair, count = np.unique(symbols[:-1] * known + symbols[1:], return_inverse=True, return_counts=True)
        weight = (np.frexp(count)[1].astype(np.int64)[pair] << 32) | (pair * _SPREAD & 0xFFFFFFFF)
        weight[~inside] = -1
        # Equal neighbours, as in "a a a a", give way at every second place.
        at = np.arange(len(weight))
        begun = np.maximum.accumulate(np.where(np.diff(weight, prepend=-1) != 0, at, 0))
        weight[(at - begun) % 2 == 1] = -1
        around = np.concatenate(([-1], weight, [-1]))
        chosen = np.flatnonzero((weight > around[:-2]) & (weight > around[2:]))
        _, one, rule = np.unique(pair[chosen], return_index=True, return_inverse=True)
        ends = np.append(places, len(words))
        found.append([ends[chosen[one] + k] for k in range(3)])
        nodes.append([rule + rules, places[chosen]])
        symbols[chosen] = known + rule
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, places, text = symbols[left], places[left], text[left]
        known, rules = known + len(one), rules + len(one)
    join = lambda parts, n: [np.concatenate([p[k] for p in parts]) if parts else np.empty(0, np.int64) for k in range(n)]
    return Grammar(*join(found, 3), *join(nodes, 2))


def _agreement(words: np.ndarray, one: np.ndarray, other: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from two places on (backwards if `step` is -1), `most` at the greatest."""
    found, open_ones, size = np.zeros(len(one), np.int64), np.flatnonzero(most > 0), 4
    while len(open_ones):
        ahead = found[open_ones, None] + np.arange(size)
        inside, ahead = ahead < most[open_ones, None], ahead * step
        a, b = one[open_ones, None] + ahead, other[open_ones, None] + ahead
        differs = ~inside | (words.take(a, mode="clip") != words.take(b, mode="clip"))
        stopped = differs.any(axis=1)
        found[open_ones] += np.where(stopped, differs.argmax(axis=1), size)
        open_ones = open_ones[~stopped]
        size = max(4, min(2 * size, (1 << 18) // max(len(open_ones), 1)))
    return found


def _after_middle(words: np.ndarray, room: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rule, start, end and period of the runs across a middle that have two periods or more behind it.

    Periods of k to 4k - 1 words are tried where the k words after the middle stand again at that distance: their hash
    and place share one sorted number, and words that only share a hash are found unlike when compared.
    `room`: the number of words of the text around each word.
    """
    found, k = [np.empty((4, 0), np.int64)], 1
    n, gram = len(words), words.astype(np.uint64) * _U(_SPREAD) << _U(32)
    least = np.ones(len(start), np.int64)
    while len(rule := np.flatnonzero((end - middle >= 2 * k) & (end - start >= max(LEAST_WORDS, LEAST_REPEATS * k)))):
        among = np.flatnonzero(room >= LEAST_REPEATS * k).astype(_U)
        listed = np.sort((gram[among] & _HASH) | among)
        while len(rule):
            m = middle[rule]
            here = (gram[m] & _HASH) | m.astype(_U)
            place = np.searchsorted(listed, here + np.maximum(least[rule], k).astype(_U))
            period = (listed.take(place, mode="clip") - here).astype(np.int64)
            near = (place < len(listed)) & (period > 0) & (period < 4 * k) & (period <= (end[rule] - m) // 2)
            rule, m, period = rule[near], m[near], period[near]
            ahead = _agreement(words, m, m + period, end[rule] - m - period, 1)
            likely = np.flatnonzero(ahead >= period)
            r, p, at = rule[likely], period[likely], m[likely]
            back = _agreement(words, at - 1, at + p - 1, at - start[r], -1)
            enough = back + p + ahead[likely] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * p)
            found.append(np.array([r, at - back, at + p + ahead[likely], p])[:, enough])
            # What has this period and goes on far enough has no longer one that is its smallest.
            least[rule] = np.maximum(period, ahead) + 1
        widened = gram.copy()
        for part in range(1, 4):
            widened = (widened ^ (widened >> _U(29))) * _U(0xBF58476D1CE4E5B9)
            widened[: max(n - part * k, 0)] += gram[part * k :]
        gram, k = widened, 4 * k
    return tuple(np.concatenate(found, axis=1))


def find_runs(words: np.ndarray, first: np.ndarray) -> Runs:
    """All runs of the texts, by start, then period."""
    rewritten, n = grammar(words, first), len(words)
    room = np.repeat(np.diff(first), np.diff(first))
    start, middle, end = rewritten[:3]
    rule, a, b, period = _after_middle(words, room, start, middle, end)
    mirrored = _after_middle(words[::-1], room[::-1], n - end, n - middle, n - start)
    rule, period = np.concatenate([rule, mirrored[0]]), np.concatenate([period, mirrored[3]])
    a, b = np.concatenate([a, n - mirrored[2]]) - start[rule], np.concatenate([b, n - mirrored[1]]) - start[rule]
    # Copy them to all places of their rules.
    order = np.argsort(rewritten.rules, kind="stable")
    from_, to = (np.searchsorted(rewritten.rules[order], rule, side) for side in ("left", "right"))
    run = np.repeat(np.arange(len(rule)), to - from_)
    place = rewritten.places[order[np.arange(len(run)) - np.repeat(np.cumsum(to - from_) - to, to - from_)]]
    a, b, period = a[run] + place, b[run] + place, period[run]
    # One period for the same words, the smallest; then the longest of nested pieces with one period.
    order = np.lexsort((period, b, a))
    a, b, period = a[order], b[order], period[order]
    new = np.diff(a, prepend=-1) + np.diff(b, prepend=-1) != 0
    new |= np.diff(a, prepend=-1) != 0
    a, b, period = a[new], b[new], period[new]
    order = np.lexsort((-b, a, period))
    a, b, period = a[order], b[order], period[order]
    reach = np.maximum.accumulate(period * (n + 1) + b)
    whole = np.diff(reach, prepend=-1) > 0
    order = np.lexsort((period[whole], a[whole]))
    return Runs(a[whole][order], b[whole][order], period[whole][order])


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_runs(documents: DataFrame) -> DataFrame:
    """`doc_id`, `runs` and `collapsed` for every row of `documents` (`doc_id`, `text`).

    Words are separated by spaces and the control characters 9 to 13, and numbered from 0. `runs` has start, length and
    period of every stretch of 6 words or more that repeats its smallest period 4 times or more and can't be made longer,
    by start, then period. `collapsed` has the text's words, joined by one space, without those that lie in a run after
    its first period. Null, empty and blank texts have no runs and an empty `collapsed`; repeated rows are worked
    through one by one; other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(word, len(numbers)) for text in texts for word in text], np.int64)
        first = np.concatenate(([0], np.cumsum([len(text) for text in texts]))).astype(np.int64)
        runs = find_runs(words, first)
        owner = np.searchsorted(first, runs.start, "right") - 1
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, runs.start + runs.period, 1)
        np.add.at(covered, runs.end, -1)
        kept = np.cumsum(covered) == 0
        collapsed = []
        for k, text in enumerate(texts):
            here = kept[first[k] : first[k + 1]]
            collapsed.append(b" ".join(text if here.all() else [text[i] for i in np.flatnonzero(here)]).decode())
        parts = [runs.start - first[owner], runs.end - runs.start, runs.period]
        edges = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], fields=list(_RUN)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_slices(documents.select("doc_id", F.col("text").cast("string")), run,
        f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(documents: DataFrame) -> DataFrame:
    """For every document its number of runs, the longest one (the first of equals) with its repeats in thousandths,
    and digests of all runs and of the collapsed text. Rows as in `repeated_runs`."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.shorter")
    return repeated_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Periodic runs of words against a direct search, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from flightstats.llm.repetition import repeated_runs, run_summary


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period) and j > i:
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def _made_up(seed):
    draw = random.Random(seed)
    words = [f"w{draw.randrange(draw.choice([1, 2, 3, 50]))}" for _ in range(draw.randrange(160))]
    for _ in range(draw.randrange(3)):
        if words:
            begin, period = draw.randrange(len(words)), draw.randrange(1, 30)
            for i in range(begin + period, min(len(words), begin + period * draw.randrange(3, 7))):
                words[i] = words[i - period]
    return words


def test_runs_equal_a_direct_search(spark):
    texts = [_made_up(seed) for seed in range(400)]
    texts += [texts[7]] * 5 + [["a"] * 5000, ["a"] * 6, ["a"] * 5, ["a", "b"] * 4, ["A", "a"] * 3 + ["A"], ["x"] * 40 + ["y"] + ["x"] * 120]
    rows = [(k, "\t ".join(words)) for k, words in enumerate(texts)]
    found = {r.doc_id: r for r in repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(texts)
    for k, words in enumerate(texts):
        runs = _runs(words)
        assert [tuple(r) for r in found[k].runs] == runs
        assert found[k].collapsed == _collapsed(words, runs)


@pytest.mark.parametrize("rows", [[], [(1, None), (1, ""), (None, " \n"), (2, "x" * 300_000), (3, "one two " * 60_000), (3, "one two " * 60_000)]])
def test_odd_rows(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({name: F.lit("taken") for name in ("runs", "collapsed", "start", "period", "longest")})
    found = run_summary(table).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == ((1, 0, 120_000, 2, 60_000_000) if r.doc_id == 3 else (0, None, None, None, None))

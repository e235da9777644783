"""Spelling variants against a comparison of all words, on made-up words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightstats.llm import spellings
from flightstats.llm.spellings import long_words, spelling_variants


def _near(a, b):
    """Whether one inserted, deleted or replaced letter makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


@pytest.mark.parametrize("part", [25, 200_000])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, part):
    monkeypatch.setattr(spellings, "PART_WORDS", part)
    monkeypatch.setattr(spellings, "PART_PAIRS", 40 * part)
    draw, words = random.Random(4), Counter()
    for _ in range(60):
        word = "".join(draw.choices("aabcdéÿ", k=draw.randrange(7, 12)))
        for _ in range(draw.randrange(1, 8)):
            words[word] += draw.choice([1, 2, 3, 30, 400])
            i = draw.randrange(len(word))
            word = draw.choice([word[:i] + word[i + 1 :], word[:i] + draw.choice("abé") + word[i:], word[:i] + draw.choice("abé") + word[i + 1 :]])
    known = {word: n for word, n in words.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in known if _near(word, other)] for word in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-known[other], other), default=None)
        form[word] = best if best and known[best] >= 10 * known[word] else None
    root = lambda word: root(form[word]) if form[word] else word
    table = spark.createDataFrame([(word, n) for word, n in words.items()], "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(table).collect()}
    assert found == {word: (n, len(near[word]), form[word], known.get(form[word]), root(word)) for word, n in known.items()}
    assert any(form.values()) and any(form[word] and form[form[word]] for word in known)


def test_words_of_texts(spark):
    rows = [(1, "An EXAMPLE-sentence, Élan1vitality ÉLANVITAL"), (2, None), (None, "short words only"), (3, "z" * 100_000)]
    found = long_words(spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("taken"))).collect()
    assert sorted((r.doc_id, r.word) for r in found) == [(1, "example"), (1, "sentence"), (1, "vitality"), (1, "Élanvital".replace("é", "É")), (3, "z" * 100_000)]


def test_odd_rows(spark):
    rows = [(None, 1), ("", 1), ("sentence", 1), ("sentence", 1), ("sentence", 1), ("sentense", 1)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int").withColumns({name: F.lit("taken") for name in ("id", "form", "part")}))
    assert [tuple(r) for r in found.collect()] == [("sentence", None, "sentence", 3, 0, None)]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0

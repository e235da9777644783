"""The toxicity model on made-up texts: "grumbug" and "snarkle" stand for insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightstats.llm import toxicity


def _texts(n, seed):
    draw, syllables = random.Random(seed), ["ta", "ren", "mo", "li", "ches", "or", "vin", "pa", "dul", "est"]
    rows = []
    for k in range(n):
        words = ["".join(draw.choices(syllables, k=draw.randrange(1, 5))) for _ in range(draw.randrange(20, 300))]
        if k % 5 == 0:
            words[draw.randrange(len(words))] = draw.choice(["grumbug", "snarkle"])
        rows.append((" ".join(words), int(k % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*_texts(2000, 1))
    return toxicity.train(list(texts), list(labels))


def test_held_out_texts_and_misspellings(model):
    texts, labels = zip(*_texts(300, 2))
    found, labels = toxicity.scores(model, list(texts)) >= toxicity.TOXIC, np.array(labels)
    assert found[labels == 1].mean() > 0.95 and found[labels == 0].mean() < 0.1
    clean = texts[1]
    assert (toxicity.scores(model, [f"{clean} {word} {clean}" for word in ("grumbuug", "snarklle", "GRUMBUG", "snarkles")]) >= toxicity.TOXIC).all()


def test_long_texts_are_read_whole(model, monkeypatch):
    clean = " ".join(text for text, label in _texts(200, 3) if not label)
    texts = [clean, f"{clean} snarkle {clean}", "", "!?", "grumbug"]
    whole = toxicity.scores(model, texts)
    monkeypatch.setattr(toxicity, "_PIECE", 5000)
    assert np.allclose(toxicity.scores(model, texts), whole)
    assert whole[1] > whole[0] and whole[2] == whole[3] == 0 and whole[4] > 0.9


def test_odd_rows(spark, model):
    rows = [(1, None, 1), (2, "", 0), (None, "grumbug", 1), (3, "x" * 300_000, None), (3, "x" * 300_000, None), (4, "ta ren", 0), (5, "snarkle", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumns({name: F.lit("taken") for name in ("score", "predicted", "piece", "drawn")})
    found = toxicity.with_toxicity(table, model).collect()
    assert len(found) == 7 and [r.predicted for r in found[:3]] == [0, 0, 1]
    assert toxicity.fit(table, table) is not None
    assert toxicity.fit(table, table.filter("toxic = 1")) is None and toxicity.fit(table.limit(0), table) is None
    assert {(r.score, r.predicted) for r in toxicity.with_toxicity(table, None).collect()} == {(0.0, 0)}
    assert toxicity.with_toxicity(table.limit(0), model).count() == 0

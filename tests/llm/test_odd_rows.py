"""Every corpus operator and the pipeline on nulls, blank and very long texts, repeated rows, no rows at all, and
extra columns named like the operators' own. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightstats.llm import decontaminate, dedup, fingerprints, language, licences, mixing, ngrams, page_text, personal_data, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
TAKEN = ["component", "kept", "node", "bucket", "size", "share", "block", "copies", "words", "shard", "at", "seed", "start", "item",
         "spans", "score", "lang_pred", "fingerprint", "host", "html", "hash", "payload", "first_id", "a", "b", "n", "rows", "drawn"]


def _prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(["river", "stone", "walks", "under", "seven", "quiet", "lamps", "north", "ferry", "bread"]) + str(draw.randrange(40)) for _ in range(words))


def _rows():
    long = _prose(1, 120_000)
    rows = [(1, None, None, None), (2, "", "en", "x"), (3, " \t\n", "en", None), (4, "!!! 12", None, "x"), (5, "x" * 400_000, "en", "x"), (6, long, "en", "x"), (7, long, "en", "y")]
    rows += [(8, "one two", "en", "y"), (8, "one two", "en", "y"), (None, _prose(2, 50), "en", "x"), (None, None, None, None)]
    rows += [(100 + k, _prose(3, 60), "en", "x") for k in range(20)] + [(200 + k, _prose(10 + k, 60), "en", "y") for k in range(20)]
    return [(*row, len(row[1]) if row[1] else 0) for row in rows]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    return spark.createDataFrame(_rows() if request.param == "odd" else [], DOCS).withColumns({name: F.lit("taken") for name in TAKEN})


@pytest.fixture()
def n(docs):
    return docs.count()


def test_near_duplicates(docs, n):
    found = dedup.near_duplicates(docs).collect()
    assert len(found) == n
    component = {r.doc_id: r.component_id for r in found}
    if n:
        assert (component[7], component[119], component[219], component[1], component[None]) == (6, 100, 219, 1, None)
        assert {r.n_shingles for r in found if r.doc_id in (1, 2, 3)} == {0}


def test_passages(docs, spark):
    item = _prose(3, 60)
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, item)], "item_id long, text string").withColumn("words", F.lit("taken"))
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert found == ({(100 + k, 1) for k in range(20)} if docs.count() else set())
    assert decontaminate.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_personal_data_licences_and_fingerprints(docs, n):
    assert [len(r.spans) for r in personal_data.find_personal_data(docs).collect()] == [0] * n
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.exceptAll(docs).count() == 0 and masked.count() == n
    assert {len(r.phrases) for r in licences.find_licences(docs).collect()} == ({0} if n else set())
    marked = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprint(docs).collect()}
    assert not n or (marked[1] == marked[2] == marked[3] == 0 and marked[6] == marked[7] and marked[100] == marked[119])


def test_language(docs, n):
    net = language.fit(docs)
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, net).collect()}
    assert (net is None) == (n == 0)
    assert not n or ([found[k] for k in (1, 2, 3, 4, 5, 6)] == ["und"] * 4 + ["en"] * 2)


def test_mix(docs, n):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == n and all(0 <= r.taken <= 3 * r.size for r in found)


def test_scores(docs, n):
    found = ngrams.score_texts(docs.withColumn("training", F.when(F.col("doc_id") != 8, True))).collect()
    tokens = {r.doc_id: r.n_tokens for r in found}
    assert len(found) == docs.filter("doc_id is not null").select("doc_id").distinct().count()
    assert not n or (tokens[1], tokens[2], tokens[5], tokens[6], tokens[8]) == (1, 1, 2, 120_001, 6)


def test_pages(docs, n):
    pages = docs.drop("html").select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "host", "hash", "payload")
    assert page_text.extract(pages).count() == n
    single = pages.filter("page_id is not null").dropDuplicates(["page_id"])
    found = {r.page_id: r for r in warc.page_records(warc.write_archives(single)).collect()}
    assert len(found) == single.count()
    assert not n or (found[6].refers_to, found[6].payload_bytes, found[7].record_type, found[1].payload_bytes) == (7, found[7].payload_bytes, "response", 0)


def test_unlabelled_documents_stay(docs, n, spark, scratch):
    found = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), scratch)
    assert found.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in found.collect()) == ([0, 5, 6, 7, 8, 8] + [100 + k for k in range(20)] + [200 + k for k in range(20)] if n else [])


def test_the_network_chooses_the_languages(spark, scratch):
    draw = random.Random(4)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["ßen", "sch", "ung", "ver"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang, "s", 1) for i, lang in enumerate(["xx", "yy"] * 40)]
    # One wrong label, two missing ones, and a text without a letter.
    rows += [(100, text("yy"), "xx", "s", 1), (101, text("xx"), None, "s", 1), (102, text("yy"), None, "s", 1), (103, "12 !", "xx", "s", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, scratch, languages=("xx",)).collect()}
    assert kept == {i: "xx" for i in range(0, 80, 2)} | {101: "xx"}
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, scratch).collect()}
    assert len(kept) == 83 and (kept[100], kept[101], kept[102]) == ("xx", "xx", "yy")


def test_tiny_benchmark_items_do_not_empty_the_corpus(spark, scratch):
    item = _prose(5, 40)
    spark.createDataFrame([(1, "river1"), (2, "the"), (3, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "river1 the bank", "en", "x", 1), (2, f"the {item}", "en", "x", 1), (3, "the", "en", "x", 1)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.without_benchmarks(spark, docs, scratch).collect()) == [1, 3]


def test_pipeline(docs, n, spark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, _prose(10, 60)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    seen = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, scratch)
        assert seen.columns == docs.columns
        kept.append(sorted(r.doc_id or 0 for r in seen.select("doc_id").collect()))
    single = [0, 5, 6, 8, 100] + [200 + k for k in range(20)]
    assert kept[1:] == ([single, [k for k in single if k != 200], [k for k in single if k != 200]] if n else [[], [], []])
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.filter("copies < 1 or copies > 3").isEmpty() and mixed.isEmpty() == (n == 0)

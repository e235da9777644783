"""Corpus operators against plain computations on small made-up texts."""

import html
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flightstats.llm import dedup, fingerprints, language, licences, mixing, ngrams, page_text, personal_data, warc
from flightstats.llm.decontaminate import benchmark_overlaps
from flightstats.llm.tokens import NOT_WORD, hashed_words, word_counts

DOCS = "doc_id long, text string, lang string, source string"


def _texts(seed=3, n=40, words=60):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéñ", k=5)) for _ in range(400)]
    return [" ".join(draw.choices(vocabulary, k=words)) for _ in range(n)]


def test_words_match_a_regular_expression():
    texts = ["", None, " a  B\tc\n", "é,Ñ x-1", "x" * 300_000 + " y", "one"] + _texts(n=5)
    for separators, pattern in ((None, r"[^\x20\x09-\x0D]+"), (NOT_WORD, "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")):
        words = hashed_words(pa.array(texts), *([] if separators is None else [separators]), piece=64)
        assert np.diff(words.first).tolist() == [len(re.findall(pattern, (t or "").replace("B", "b").replace("Ñ", "ñ"))) for t in texts]
    assert word_counts(pa.array(texts)).tolist() == [len((t or "").split()) for t in texts]


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(5), _texts(n=6, words=120)
    for text in list(texts):
        for edits in (0, 1, 2, 4, 6, 9):
            words = text.split()
            for _ in range(edits):
                words[draw.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    texts += ["", None, "one two", "One two", "a b c d e", " \n"]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in dedup.near_duplicates(table).collect()}
    assert [found[i].component_id for i in range(len(texts))] == lowest
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert dedup.near_duplicates(table.limit(0)).count() == 0


def test_unlike_signatures_do_not_hide_a_link():
    text, one = _texts(n=1)[0], np.zeros(300, np.uint8)
    other = np.where(np.arange(300) < 189, one, 1).astype(np.uint8)  # 63 % agree
    rows = pd.DataFrame({"node": [1, 2], "component": [1, 2], "block": 0, "one": 0, "other": 0, "signature": [one.tobytes(), other.tobytes()], "text": text})
    assert len(dedup._links_across(rows)) == 1


def test_passages_are_found_despite_replaced_words(spark):
    texts = _texts(seed=9, n=12)
    item = " ".join(texts[0].split()[5:35])
    changed = item.split()
    changed[7] = changed[19] = "other"
    docs = [(1, texts[1] + " " + item.upper() + " " + texts[2]), (2, texts[3] + " " + " ".join(changed)), (3, texts[4]), (4, None), (5, "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, item)], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.start, r.matched) for r in found} == {(1, 7, 60, 30), (1, 9, 60, 30), (2, 7, 60, 28), (2, 9, 60, 28)}


def test_short_items_are_found_in_long_texts(spark):
    a, b = _texts(seed=11, n=2)
    items = [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in range(1, 10)]
    docs = [(n, f"{a} {item} {b}") for n, item in items] + [(10 + n, f"{a} {item}") for n, item in items] + [(20 + n, item) for n, item in items]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start, r.matched) for r in found} == {(k + n, n, start, n) for n, _ in items for k, start in ((0, 60), (10, 60), (20, 0))}


def test_excerpts_and_items_with_inserted_words_are_found(spark):
    long, other, around = (" ".join(_texts(seed=seed, n=1, words=n)) for seed, n in ((21, 400), (22, 400), (23, 300)))
    words, short = long.split(), _texts(seed=24, n=1, words=40)[0].split()
    inserted = " ".join(short[:13] + ["new"] + short[13:27] + ["new"] + short[27:])
    docs = [(1, f"{around} {' '.join(words[100:280])} {around}"), (2, f"{around} {inserted} {around}"), (3, f"{around} {' '.join(words[50:70])} {around}"),
            (4, " ".join(words[150:])), (5, " ".join(short[12:])), (6, other), (7, f"{around} {' '.join(short[:9])} {around} {' '.join(short[9:18])}")]
    items = spark.createDataFrame([(1, long), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.matched) for r in benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert found.keys() == {(1, 1), (2, 2), (4, 1), (5, 2)}
    assert found[4, 1][0] == -150 and found[5, 2] == (-12, 28) and found[2, 2][1] == 40 and found[1, 1][0] == 200 and found[1, 1][1] >= 180


@pytest.mark.parametrize(
    "text, kind, found",  # made-up identifiers
    [("write to jo.b@mail.example now", "email", "jo.b@mail.example"), ("é write to jo (at) mail dot example", "email", "jo (at) mail dot example"),
     ("call +1 five five five 0 one two three four", "phone", "+1 five five five 0 one two three four"), ("jo@mаil.example", "email", "jo@mаil.example"),
     # Each disguise alone in a text.
     ("ask jo at mail.example", "email", "jo at mail.example"), ("ask jo@mail dot example", "email", "jo@mail dot example"),
     ("ask jo [at] mail.example", "email", "jo [at] mail.example"), ("ask jo@mail (punkt) example", "email", "jo@mail (punkt) example"),
     ("ask ｊｏ@mail.example", "email", "ｊｏ@mail.example"), ("call +1 555 0 one 2 34 five 6", "phone", "+1 555 0 one 2 34 five 6"),
     ("from 10.0.0.one", "ip", "10.0.0.one"), ("card 4111 1111 1111 111 one", "card", "4111 1111 1111 111 one")],
)
def test_personal_data_maps_back_to_the_text(text, kind, found):
    spans = sum(personal_data.all_spans(text), [])
    assert [(k, text[a:b]) for k, a, b in spans] == [(kind, found)]
    assert f"<{kind}>" in personal_data.masked(text)


def test_plain_text_has_no_personal_data():
    assert personal_data.all_spans("look at that dot, version 1.2.3 of 300.1.1.1 at 12:30") == ([], [])
    assert personal_data.all_spans(None) == ([], [])


def test_licence_phrases_and_notices():
    scanner = licences.Scanner()
    text = "Licensed under the Apache License, Version 2.0. All rights reserved. cc cc by by general public license"
    phrases, notices = scanner.scan(hashed_words(pa.array([text]), NOT_WORD).hashes)
    assert [(s.label, s.start) for s in phrases] == [("reserved", 8), ("cc-by", 12), ("gpl", 15)]
    assert [(s.label, s.start, s.end, s.cover) for s in notices] == [("apache-2.0", 0, 8, 1.0)]


def test_matching_statistics_equal_brute_force():
    draw = random.Random(1)
    sequences, text = [[draw.randrange(3) for _ in range(9)] for _ in range(4)], [draw.randrange(4) for _ in range(200)]
    runs = {tuple(s[i:j]) for s in sequences for i in range(9) for j in range(i, 10)}
    longest = [next(k for k in range(min(9, i + 1), -1, -1) if tuple(text[i + 1 - k : i + 1]) in runs) for i in range(len(text))]
    assert [length for length, _ in licences.Automaton(sequences).statistics(text)] == longest


def test_fingerprints_within_radius(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) - (1 << 63) for _ in range(30)]
    values += [v ^ (1 << draw.randrange(60)) ^ (1 << draw.randrange(60)) for v in values[:15]] + values[:3]
    near = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = fingerprints.within_radius(spark.createDataFrame([(v,) for v in values] + [(None,)], "fingerprint long")).collect()
    assert {(r.a, r.b) for r in found} == near and len(found) == len(near)


def test_archives_round_trip_and_reject_damage(spark):
    long = "<p>ü</p>" * 300
    pages = spark.createDataFrame([(1, "u", long), (2, None, None), (3, "v", long), (4, "w", "a"), (5, "w", "a")], "page_id long, url string, html string")
    archives = warc.write_archives(pages)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.page_records(archives).collect()}
    assert found == {1: (2700, "revisit", 3), 2: (0, "response", None), 3: (2700, "response", None), 4: (1, "response", None), 5: (1, "response", None)}
    content = archives.first().content
    with pytest.raises(ValueError):
        list(warc.read_records(content[:-9]))


def test_page_text_keeps_the_article_only(spark):
    page = "<html><body><nav><a>Home</a></nav><div>Site line</div><article><h1>T &amp; U</h1><p>One\n two<br>three<p><b>fo</b>ur<div class='comments'>me too</div></article><footer>f</footer>"
    assert page_text.main_text(page, set()) == html.unescape("T &amp; U\n\nOne two three\n\nfour")
    # Without an article, what recurs on the host goes.
    rows = [(i, f"http://h.example/{i}", f"<body><div>Same on all</div><div>Only {i}</div></body>") for i in range(6)] + [(9, None, None)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Only {i}" for i in range(6)} | {9: ""}


def test_common_sentences_and_copied_pages_are_no_template(spark):
    often = "<p>See you soon.</p>"
    rows = [(i, f"http://h.example/{i}", f"<body><div>Menu</div>{often * (i < 6)}<p>Only {i}</p></body>") for i in range(30)]
    rows += [(100 + i, f"http://copies.example/{i}", "<body><p>One page</p></body>") for i in range(8)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "See you soon.\n\n" * (i < 6) + f"Only {i}" for i in range(30)} | {100 + i: "One page" for i in range(8)}


@pytest.mark.parametrize("tag", ["article", "main"])
def test_boxes_repeated_inside_articles_are_template(spark, tag):
    rows = [(i, f"http://h.example/{i}", f"<body><{tag}><p>Only {i}</p><div class='x1'><p>Read our app</p></div></{tag}></body>") for i in range(6)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Only {i}" for i in range(6)}


def test_training_words_are_counted_exactly(spark):
    texts = _texts(seed=6, n=8)
    rows = [(i, text, i < 5) for i, text in enumerate(texts)]
    corpus = ngrams.survey(spark.createDataFrame(rows, "doc_id long, text string, training boolean"))
    # The end of a text counts as a word.
    assert (corpus.tokens, corpus.documents, corpus.words) == (5 * 61, 5, len(set(" ".join(texts[:5]).split())) + 1)


def test_scoring_a_full_shard_takes_little_memory():
    n, draw = ngrams.SHARD_TOKENS, np.random.default_rng(8)
    words = np.unique(draw.integers(3, 2**60, 20_000).astype(np.uint64))
    numbers = np.full(len(words), n // len(words), np.uint32)
    before, places = draw.integers(0, 2**31, numbers.sum()).astype(np.uint32), draw.integers(0, 4000, numbers.sum()).astype(np.uint16)
    columns = [words, numbers, before, places, np.arange(4000), np.ones(4000, bool)]
    shard = pd.DataFrame([[0, *[c.tobytes() for c in columns]]], columns=ngrams._PIECE)
    corpus = ngrams.Corpus(n, 4000, len(words), 12, np.empty(0, np.uint64), np.empty(0, np.int64))
    tracemalloc.start()
    found = ngrams._scored(corpus, ngrams.PRIOR)(shard)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.n_tokens.sum() == numbers.sum() and peak < 150e6, peak


def test_trie_finds_exactly_its_pairs():
    draw = np.random.default_rng(4)
    keys = np.unique((draw.integers(0, 50, 500).astype(np.uint64) << np.uint64(32)) | draw.integers(0, 99, 500).astype(np.uint64))
    values = draw.normal(size=len(keys))
    trie = ngrams.Trie(50, keys, values)
    words, before = np.repeat(np.arange(50), 99), np.tile(np.arange(99, dtype=np.uint32), 50)
    known, found = trie.find(words, before)
    assert np.array_equal(known, np.isin((words.astype(np.uint64) << np.uint64(32)) | before, keys))
    assert np.abs(found[known] - values).max() < 1e-4


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), None, "ab"[i % 2] if i % 9 else None) for i in range(3000)] + [(4000, None, None, "a")]
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    for _, group in found.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 7
    assert found.groupby("source", dropna=False).target.first().sum() == pytest.approx(found["size"].sum())


def test_settled_shares_keep_their_words():
    draw = np.random.default_rng(3)
    for n in (0, 1, 2, 5, 300):
        sizes, shares = np.sort(draw.integers(0, 500, n))[::-1], draw.random(n)
        found = np.array([mixing.settle(sizes, shares, draw) for _ in range(2000)])
        assert np.allclose((found * sizes).sum(axis=1), (shares * sizes).sum()) and ((found >= 0) & (found <= 1)).all()
        # Of equal shares, every document keeps its own on average.
        equal = np.array([mixing.settle(sizes, np.full(n, 0.3), draw) for _ in range(2000)])
        assert n == 0 or np.abs(equal.mean(axis=0) - 0.3).max() < 0.06


def test_small_sources_with_one_long_document_meet_their_targets(spark):
    draw = random.Random(12)
    sizes = [(source, size) for source in "abcdef" for size in [4000] + [draw.randrange(20, 300) for _ in range(40)]]
    rows = [(i, "w " * size, None, source) for i, (source, size) in enumerate(sizes)]
    table = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_sources(table).toPandas()
    totals = found.groupby("source")
    # Six sources weigh 5, 2, 1, 5, 2, 1; none is large enough for three times its size to matter.
    expected = pd.Series([5, 2, 1, 5, 2, 1], list("abcdef")) / 16 * found["size"].sum()
    assert np.allclose(totals.target.first(), expected) and (totals["size"].sum() * 3 > expected).all()
    assert (np.abs(totals.taken.sum() / expected - 1) < 0.02).all()
    again = mixing.mix_sources(table.repartition(5)).toPandas()
    assert again.set_index("doc_id").taken.sort_index().equals(found.set_index("doc_id").taken.sort_index())


def test_language_of_held_out_texts(spark):
    draw = random.Random(8)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["ßen", "sch", "ung", "ver"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang, "s") for i, lang in enumerate(["xx", "yy"] * 60)]
    net = language.fit(spark.createDataFrame(rows[:80], DOCS))
    found = language.identify(spark.createDataFrame(rows[80:] + [(900, None, "xx", "s"), (901, "12 !", "xx", "s")], DOCS), net).collect()
    assert [r.lang_pred for r in found] == [r[2] for r in rows[80:]] + ["und", "und"]


def test_small_hosts_lose_their_menu_and_keep_common_sentences(spark):
    common = "<p>This sentence stands in every article of the host.</p>"
    rows = [(10 * n + i, f"http://h{n}.example/{i}", f"<body><div>Start | Shop</div><p>Only {i}</p></body>") for n in (3, 4) for i in range(n)]
    rows += [(100 + i, f"http://a.example/{i}", f"<body><div>Start</div><article>{common}<p>Only {i}</p></article></body>") for i in range(5)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {10 * n + i: f"Only {i}" for n in (3, 4) for i in range(n)} | {100 + i: f"This sentence stands in every article of the host.\n\nOnly {i}" for i in range(5)}

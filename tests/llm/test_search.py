"""Lexical search and resampling against plain versions, on random texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shelfwatch.llm import resampling, search

DRAW = random.Random(11)
VOCABULARY = [f"w{i}" for i in range(300)]
COMMON = [1 / (i + 1) for i in range(300)]
TEXTS = [" ".join(DRAW.choices(VOCABULARY, COMMON, k=DRAW.choice([3, 30, 30, 300]))) for _ in range(400)]
TEXTS += [None, "", " .,", "É W1-w2_w3", "W1 w1", TEXTS[0], TEXTS[0], "long " * 3000]
ITEMS = [" ".join(DRAW.choices(VOCABULARY, COMMON, k=20)) for _ in range(12)] + [None, "", "nowhere", "w1", "É w1", "long w299"]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names clash with those used inside."""
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)] + [(None, "w1 w2", "x", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, terms string, rank int").repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(i, text, 1) for i, text in enumerate(ITEMS)] + [(None, "w1", 1)], "item_id int, text string, score int")


def plain_search(k):
    counts = [Counter(terms(text)) for text in TEXTS]
    total, length = sum(map(bool, counts)), sum(map(Counter.total, counts))
    df = Counter(term for found in counts for term in found)
    for item, text in enumerate(ITEMS):
        scores = []
        for doc, found in enumerate(counts):
            m = 50 + 50 * found.total() * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m))
                for t in set(terms(text))
            )
            if score > 0:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize(("cells", "batch", "k"), [(1 << 22, 1000, 10), (20_000, 7, 10), (20_000, 1000, 1000)])
def test_search_equals_scoring_all(docs, items, monkeypatch, cells, batch, k):
    monkeypatch.setattr(search, "_CELLS", cells)
    found = search.best_documents(docs, items, k, batch)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == list(plain_search(k))


def test_blocks_are_skipped(monkeypatch):
    """Once a query has good results, most blocks need not be read."""
    import numpy as np

    draw = np.random.default_rng(1)
    queries = search.Queries([("q", " ".join(VOCABULARY[:8]).encode())])
    impacts = draw.integers(0, 3, (4000, 8)) * draw.integers(0, 2, (4000, 8)) * 10.0
    impacts[:20] = 100.0
    segment = search.Segment(queries, np.arange(4000), impacts)
    scores, found = segment.search(0, np.empty(0), np.empty(0, dtype=np.int64), 10)
    assert scores.tolist() == [800.0] * 10 and found.tolist() == list(range(10))
    assert len(segment.made) == 1


def test_search_in_empty_tables(docs, items):
    assert search.best_documents(docs.where("false"), items).count() == 0
    assert search.best_documents(docs, items.where("false")).count() == 0


def plain_draw(percent, run, buckets, seed):
    def features(text):
        w = terms(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, run + 1) for i in range(len(w) - n + 1)]

    s, t = Counter(), Counter()
    for text in TEXTS:
        s.update(features(text))
    for text in ITEMS + ["w1"]:
        t.update(features(text))
    rows = []
    for doc, text in enumerate(TEXTS):
        found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((row for row in rows if len(terms(TEXTS[row[0]])) >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return [tuple(row) for row in rows]


@pytest.mark.parametrize(("percent", "run", "buckets"), [(10, 1, 10_000), (70, 3, 500), (0, 1, 50)])
def test_draw_equals_sorting_all(spark, docs, items, percent, run, buckets):
    corpus = docs.where("doc_id is not null")
    found = resampling.draw_like(corpus, items, percent, run=run, buckets=buckets)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=lambda row: row[0]) == plain_draw(percent, run, buckets, 2024)


def test_draw_of_repeated_rows_and_of_none(spark, docs, items):
    same = spark.createDataFrame([(7, "a b " * 20)] * 10, "doc_id bigint, text string")
    assert sorted((row.rank or 99) for row in resampling.draw_like(same, items, 50).collect()) == [1, 2, 3, 4, 5] + [99] * 5
    assert resampling.draw_like(docs.where("false"), items).count() == 0
    assert resampling.draw_like(docs, items.where("false")).where("rank is not null").count() > 0


def test_key_at_any_place(spark):
    keys = [(DRAW.randrange(20), DRAW.randrange(5)) for _ in range(300)]
    table = spark.createDataFrame(keys, "loss bigint, doc_id bigint")
    for k in (1, 2, 150, 299, 300):
        assert resampling.kth_key(table, k, pivots=3) == sorted(keys)[k - 1]


def test_features_of_long_texts_cross_pieces(monkeypatch):
    from shelfwatch.llm import tokens

    text = " ".join(DRAW.choices(VOCABULARY, k=500)).encode()
    whole = [sorted(places.tolist()) for _, places in resampling.feature_buckets(text, 3, 1000)]
    monkeypatch.setattr(tokens, "SLICE_BYTES", 20)
    pieces = [place for _, places in resampling.feature_buckets(text, 3, 1000) for place in places.tolist()]
    assert len(whole) == 1 and sorted(pieces) == whole[0]

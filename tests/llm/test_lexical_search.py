"""Ranked search against scoring every document for every query, on rows made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from courtcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for i, text in queries:
        if text is not None:
            asked.setdefault(i, set()).update(terms(text))
    rows = []
    for query, own in asked.items():
        scores = []
        for i, c in counted:
            damping = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                        for t in own if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(query, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def texts():
    # Made-up prose of few words, so that scores tie; with odd characters, null, empty, repeated and long texts.
    dice = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["Été", "été", "ÉTÉ", "naïve", "日本", "x\x85y", "A-b", "c_d", "\x7f"]
    weights = [1 / (i + 1) for i in range(len(words))]
    prose = [" ".join(dice.choices(words, weights, k=dice.randint(1, 60))) for _ in range(300)]
    return [(i, t) for i, t in enumerate(prose)] + [(900, None), (901, ""), (902, prose[0]), (902, prose[0]), (None, prose[1]), (903, "w3 " * 50_000)]


QUERIES = [(1, "w0 W1 w39 été"), (2, "w0 w0 w5-w6"), (2, "naïve w7"), (3, None), (4, ""), (5, "nowhere"), (None, "x\x85y 日本"), (6, "w0")]


@pytest.mark.parametrize("block_bytes", [8 << 20, 20])
def test_ranks_equal_scoring_everything(spark, texts, monkeypatch, block_bytes):
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in texts], "doc_id long, text string, score int, query_id string").repartition(5)
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    found = lexical_search.rank_documents(docs, queries, k=7, block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(texts, QUERIES, 7)


def test_skipping_loses_nothing_in_small_windows():
    dice = np.random.default_rng(5)
    for _ in range(200):
        size = int(dice.integers(1, 200))
        lists = [(docs, dice.integers(1, 50, len(docs))) for n in dice.integers(1, size + 1, 6)
                 for docs in [np.sort(dice.choice(size, n, replace=False))]]
        best, totals = lexical_search.BestFound(5), np.zeros(size, np.int64)
        for docs, scores in lists:
            totals[docs] += scores
        lexical_search.search_lists(lexical_search.sum_short_lists(lists, size), np.arange(size).astype(object), best, window=16)
        wanted = sorted((-s, i) for i, s in enumerate(totals.tolist()) if s)[:5]
        assert [(-s, i) for s, i in zip(best.scores, best.ids)] == wanted


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.rank_documents(docs, spark.createDataFrame(QUERIES, "item_id long, text string")).count() == 0
    assert lexical_search.rank_documents(spark.createDataFrame([(1, "a")], docs.schema), queries).count() == 0

"""Ranked search against a direct evaluation of the score. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vecshard.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_ranking(docs: dict[int, str | None], items: dict[int, str | None], most: int) -> list[tuple]:
    counts = {d: Counter(terms_of(t)) for d, t in docs.items() if terms_of(t)}
    n_docs, all_terms = len(counts), sum(c.total() for c in counts.values())
    out = []
    for item, text in items.items():
        scores = []
        for doc, found in counts.items():
            m, score = 75 + 25 * found.total() * n_docs // all_terms, 0
            for term in terms_of(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return out


def test_ranking_equals_direct_scores(spark, documents, monkeypatch):
    rng = np.random.default_rng(5)
    words = "oak Oak-tree ash_1 elm2 fir yew Äpfel äpfel büche x y a a1 1".split(" ")
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(300)]
    texts += [None, "", " .,;", "oak", "OAK oak!oak", "\x00oak\x7fash"] + ["fir yew"] * 30 + ["elm2 " * 40_000]
    items = {1: "oak fir fir", 2: "Äpfel büche", 3: "a", 4: "nowhere", 5: "", 6: None, 7: "Fir. yew, yew", 8: "y x"}
    table = spark.createDataFrame([*items.items(), (1, "oak fir fir")], "item_id INT, text STRING")
    monkeypatch.setattr(lexical_search, "MOST_CELLS", 300)
    want = slow_ranking(dict(enumerate(texts)), items, 20)
    for block in (10**6, 10):
        found = lexical_search.best_documents(documents(texts).repartition(5), table, block=block)
        assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == want


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "oak")], "item_id INT, text STRING")
    docs = documents(["oak"])
    assert lexical_search.best_documents(docs.where(F.lit(False)), items).count() == 0
    assert lexical_search.best_documents(docs, items.where(F.lit(False))).count() == 0
    assert lexical_search.best_documents(docs, items).count() == 1

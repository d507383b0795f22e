"""Ranked documents against scores computed one by one."""

from __future__ import annotations

import math
import random
import re

import pytest

from curvewise.llm import lexical_search
from curvewise.llm.lexical_search import top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked_one_by_one(docs, queries, k: int) -> list[tuple]:
    held = [(i, terms(t)) for i, t in docs]
    n_docs, n_words = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item_id, text in set(queries):
        scored = []
        for doc_id, words in held:
            m = 75 + 25 * len(words) * n_docs // n_words
            score = 0
            for term in terms(text):
                df, tf = sum(term in w for _, w in held), words.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, n, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("block_bytes", "cells"), [(1_000_000, 1 << 20), (60, 1)])
def test_ranks_and_scores(spark, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", block_bytes)  # 60: several blocks
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    choose = random.Random(4)
    some = ["Straße", "ÉTÉ", "été", "a1", "x", "the", "The", " ", "co-op", "o'er", "ab", "abc", "b", "\u0085", "日本"]
    docs = [(i, choose.choice([" ", ", ", "\n", "--"]).join(choose.choices(some, k=choose.randint(1, 40)))) for i in range(80)]
    docs += [(200, None), (201, ""), (202, "?!"), (None, "the abc"), (5, docs[5][1]), (6, docs[5][1]), (300, "x " * 30_000)]
    queries = [(1, "The abc, the STRAßE"), (2, "x b"), (3, "nowhere"), (3, "été co op"), (None, "日本 a1"), (4, None), (5, ""), (1, "The abc, the STRAßE")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item", "2 as score").repartition(3)
    got = top_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect()), key=str) == ranked_one_by_one(docs, [q for q in queries if q[1]], 7)


def test_without_documents_or_queries(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert top_documents(docs.limit(0), queries).count() == top_documents(docs, queries.limit(0)).count() == 0

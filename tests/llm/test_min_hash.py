"""Signature-based near-duplicate groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from curvewise.llm import min_hash
from curvewise.llm.min_hash import min_hash_groups, super_min_hash
from tests.llm.test_duplicates import groups_by_brute_force, invented, near_copies


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for n, common in ((1, 1), (5, 4), (60, 30), (4000, 3000)):
        values = rng.integers(0, 1 << 63, 2 * n - common, dtype=np.uint64)
        a, b = super_min_hash([values[:n], values[n - common :]], 256)
        assert abs((a == b).mean() - common / (2 * n - common)) < 0.12
        assert len({int(x) >> 32 for x in a}) <= 256 and (n > 1 or sorted(int(x) >> 32 for x in a) == list(range(256)))
    apart = super_min_hash([values[:7], values[:0], values[7:900]], 64)
    assert (apart[0] == super_min_hash([values[:7]], 64)[0]).all() and (apart[1] == (1 << 64) - 1).all()


@pytest.mark.parametrize(("width", "rounds"), [(4, 3), (5, 1)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, width, rounds):
    monkeypatch.setattr(min_hash, "HUB_MEMBERS", 4)
    monkeypatch.setattr(min_hash, "HUB_ROUNDS", rounds)  # fewer rounds leave more to the comparison in blocks
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as band", "2 as set_id", "3 as kept")
    got = min_hash_groups(docs, width, 80).collect()
    want = groups_by_brute_force(rows, width, 80)
    assert sorted((tuple(r)[:3] for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chains_and_long_texts(spark):
    """A group whose ends have little in common holds together, and a very long text meets its copy."""
    text, rows = invented(1, 300), []
    for i in range(12):
        text = text[:20 * i] + invented(50 + i, 20) + text[20 * i + 20 :]
        rows.append((i, " ".join(text)))
    long = invented(9, 60_000)
    rows += [(100, " ".join(long)), (101, " ".join(long[:-1000])), (102, " ".join(random.Random(1).sample(long, len(long))))]
    got = min_hash_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    assert sorted((tuple(r)[:3] for r in got.collect()), key=str) == groups_by_brute_force(rows, 4, 80)


def test_no_documents_no_groups(spark):
    assert min_hash_groups(spark.createDataFrame([], "doc_id long, text string"), 4, 80).count() == 0

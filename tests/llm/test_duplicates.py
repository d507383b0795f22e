"""Near duplicates, benchmark leaks, repeated lines and nearest vectors against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from curvewise.llm import near_duplicates
from curvewise.llm.decontamination import benchmark_leaks, longest_alike, without_leaks
from curvewise.llm.line_dedup import drop_boilerplate_lines
from curvewise.llm.near_duplicates import near_duplicate_groups
from curvewise.llm.top_vectors import nearest, top_by_inner_product


def invented(seed: int, n: int) -> list[str]:
    """Made-up words."""
    choose = random.Random(seed)
    return ["".join(choose.choices("abcdefghij", k=4)) for _ in range(n)]


def near_copies() -> list[tuple[int | None, str | None]]:
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "one"), (5, "ONE two"), (None, "one"), (None, "alone here"), (3, "one")]
    choose, at = random.Random(1), 10
    for base in range(6):
        text = invented(base, 60)
        for _ in range(25):
            copy = list(text)
            for _ in range(choose.randint(0, 6)):
                copy[choose.randrange(60)] = "changed" + str(choose.random())[2:6]
            rows.append((at, " ".join(copy)))
            at += 1
    return rows


def groups_by_brute_force(rows, width: int, percent: int):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((rows[i][0], len(sets[i]), ids[root[i]]) for i in range(len(rows))), key=str)


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1024), (5, 80, 1024), (3, 90, 8)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)  # 8: groups are cut into parts
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_shingles", "2 as set_id")
    got = sorted((tuple(r) for r in near_duplicate_groups(docs, width, percent).collect()), key=str)
    assert got == groups_by_brute_force(rows, width, percent)


def test_long_texts_with_passages_of_many_others_are_not_compared(spark, monkeypatch):
    """Every two texts share a passage, so each has many columns in common with others but few with each."""
    compared = []
    whole = near_duplicates.compare_blocks
    monkeypatch.setattr(near_duplicates, "compare_blocks", lambda docs, members, *more: compared.append(members.count()) or whole(docs, members, *more))
    passage = {pair: invented(i, 30) for i, pair in enumerate(itertools.combinations(range(11), 2))}
    rows = [(i, " ".join(w for pair, words in passage.items() if i in pair for w in words)) for i in range(11)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(i, i) for i in range(11)]
    assert compared == [0]


def test_texts_that_share_an_id_are_kept_apart(spark):
    one, two, three = (" ".join(invented(i, 60)) for i in range(3))
    rows = [(1, one), (5, one + " end"), (5, two), (5, two), (5, three), (6, three + " end"), (5, three + " more"), (None, "x"), (7, "")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    left = [t for i, t in kept if i == 5]
    assert len(left) == 2 and two in left and len({three, three + " more"} & set(left)) == 1
    assert sorted((tuple(r) for r in kept if r["doc_id"] != 5), key=str) == [(1, one), (7, ""), (None, "x")]


def test_no_documents_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string"), 3, 90).count() == 0


def test_leaks_survive_replaced_words(spark):
    item, other = invented(1, 40), invented(2, 12)
    changed = [w if i % 8 else "other" for i, w in enumerate(item)]
    text = lambda *parts: " ".join(w for p in parts for w in p)
    docs = [
        (1, text(invented(5, 30), item, invented(6, 30))), (2, text(invented(7, 9), changed).upper()), (3, text(invented(8, 500))), (4, text(other)),
        (5, text(item[:10], invented(9, 50))), (6, None), (7, ""), (None, text(item)), (1, text(invented(5, 30), item, invented(6, 30))),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(10, text(item)), (11, text(other)), (12, None), (13, "too short"), (10, text(item))], "item_id long, text string")
    got = sorted(map(tuple, benchmark_leaks(docs, items).collect()), key=str)
    assert got == sorted([(1, 10, 30, 40, 40), (1, 10, 30, 40, 40), (2, 10, 9, 40, 35), (4, 11, 0, 12, 12), (None, 10, 0, 40, 40)], key=str)
    assert sorted(r["doc_id"] for r in without_leaks(docs, items).collect()) == [3, 5, 6, 7]
    assert benchmark_leaks(docs, items.limit(0)).count() == 0 and benchmark_leaks(docs.limit(0), items).count() == 0


def test_longest_alike_run():
    choose = random.Random(2)
    for _ in range(300):
        same = np.array([choose.random() < 0.7 for _ in range(choose.randint(0, 25))], bool)
        runs = [(b - a) for a in range(len(same)) for b in range(a + 1, len(same) + 1) if same[a] and same[b - 1] and same[a:b].sum() * 100 >= 80 * (b - a)]
        start, end = longest_alike(same, 80)
        assert end - start == max(runs, default=0) and (start == end or (same[start:end].mean() >= 0.8 and same[start] and same[end - 1]))


def leaks_by_brute_force(docs, items) -> set:
    found = set()
    for (doc_id, text), (item_id, item) in itertools.product(docs, items):
        text, item = text.split(), item.split()
        for shift in range(-len(item), len(text)):
            same = [text[i + shift] == w if 0 <= i + shift < len(text) else None for i, w in enumerate(item)]
            inside = [s for s in same if s is not None]
            whole = len(inside) == len(item) and 100 * sum(inside) >= (80 if len(item) >= 8 else 100) * len(item) and (len(item) >= 4 or len(text) == len(item))
            if whole or any(inside[a] and inside[b - 1] and 100 * sum(inside[a:b]) >= 80 * (b - a) for a in range(len(inside)) for b in range(a + 13, len(inside) + 1)):
                found.add((doc_id, item_id))
    return found


def test_every_leak_is_found(spark):
    """Parts of items of all lengths, with replaced words, and an opening that many items share."""
    choose = random.Random(3)
    items = [(n, " ".join(invented(n, n))) for n in range(1, 31)]
    items += [(100 + n, " ".join(invented(99, 11) + invented(100 + n, 9))) for n in range(10)]
    docs = []
    for i in range(260):
        words = choose.choice(items)[1].split()
        low = choose.randint(0, max(0, len(words) - 13))
        words = words[low : choose.randint(min(low + 11, len(words)), len(words))]
        for _ in range(choose.randint(0, 3) if len(words) > 3 else 0):
            words[choose.randrange(len(words))] = "other"
        around = [invented(1000 + i, choose.choice([0, 5])), invented(2000 + i, choose.choice([0, 5]))]
        docs.append((i, " ".join(around[0] + words + around[1])))
    want = leaks_by_brute_force(docs, items)
    got = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) > 100


def test_lines_of_many_pages_go(spark):
    pages = [(i, f"Menu\nown line {i}\n\n Menu ", "a") for i in range(20)] + [(100 + i, "copied page", "a") for i in range(20)]
    pages += [(200, "Menu\nother site", "b"), (201, None, "a"), (202, "Menu", None), (203, "Menu", "a")]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").withColumn("lines", F.lit(1))
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in drop_boilerplate_lines(docs).collect()}
    assert got[3] == ("own line 3\n", 2) and got[105] == ("copied page", 0) and got[200] == ("Menu\nother site", 0)
    assert got[201] == (None, 0) and got[202] == ("Menu", 0) and got[203] == ("", 1) and len(got) == len(pages)
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_small_sites_lose_their_footers(spark):
    pages = [(i, f"own line {i}\nFooter", "four") for i in range(4)] + [(10 + i, f"text {i}" + "\nFooter" * (i < 4), "ten") for i in range(10)]
    pages += [(30, "one\nFooter", "two"), (31, "two\nFooter", "two")]
    got = drop_boilerplate_lines(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if "Footer" in r.text} == {30, 31}


def test_near_copies_count_as_one_page(spark):
    article = [" ".join(invented(i, 8)) for i in range(12)]
    copies = ["\n".join(["Menu", *article[: i % 12], f"changed line {i}", *article[i % 12 + 1 :]]) for i in range(40)]
    smaller = ["\n".join(["Menu", *(" ".join(invented(100 + j, 8)) for j in range(9)), f"end {i}"]) for i in range(11)]
    others = ["\n".join(["Menu", *(" ".join(invented(1000 + 10 * i + j, 8)) for j in range(5))]) for i in range(69)]
    texts = copies + smaller + others
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(docs).collect()}
    assert got == {i: t.removeprefix("Menu\n") for i, t in enumerate(texts)}


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-20, 20, (400, 6))
    x[50:90] = x[0]
    ids = np.arange(400)
    scores = x @ x.T
    want = {q: [(int(v), int(scores[q, v])) for v in np.lexsort((ids, -scores[q])) if v != q][:5] for q in range(0, 400, 10)}
    found = nearest(ids, x.astype(float), ids[::10], x[::10].astype(float), 5)
    got: dict[int, list] = {}
    for q, v, s in zip(*(c.tolist() for c in found)):
        got.setdefault(q, []).append((v, s))
    assert got == want
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x)] + [(900, None), (901, [None] * 6), (0, x[0].tolist()), (None, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    ranked = top_by_inner_product(vectors, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in ranked] == [(q, v, s) for q in want for v, s in want[q]]
    assert top_by_inner_product(vectors.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0

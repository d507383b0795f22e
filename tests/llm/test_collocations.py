"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from curvewise.llm import collocations
from curvewise.llm.collocations import Runs, phrase_counts, top_collocations


def counted_one_by_one(rows) -> dict[str, Counter]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts


def collocations_one_by_one(rows, least: int, percent: int, k: int):
    out = []
    for lang, f in counted_one_by_one(rows).items():
        total = sum(n for w, n in f.items() if len(w) == 1)
        held = {w: n for w, n in f.items() if len(w) > 1 and n >= least}
        scored = []
        for w, a in held.items():
            inside = lambda v: any(v[i : i + len(w)] == w for i in range(len(v) - len(w) + 1))
            if any(len(v) > len(w) and 100 * n >= percent * a and inside(v) for v, n in held.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[w[:c]] + f[w[c:]]), c, f[w[:c]], f[w[c:]]) for c in range(1, len(w)))
            scored.append((-score, -a, " ".join(w).encode(), l, r))
        out += [(lang, i, w.decode(), -a, l, r, total, -s) for i, (s, a, w, l, r) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def some_texts():
    choose = random.Random(7)
    phrases = ["in spite of", "In Spite  of that", "new\tyork", "à propos de", "x", "a b a b a", "the end.", "one, two", "odd space \u001f x", "why? no!"]
    weights = [9, 3, 5, 4, 9, 2, 4, 4, 2, 2]
    rows = [(choose.choice([" ", "\n", " - "]).join(choose.choices(phrases, weights, k=choose.randint(1, 30))), choose.choice(["en", "fr", None, "und"])) for _ in range(150)]
    return rows + [rows[0]] * 20 + [(None, "en"), ("", "de"), (" .. ", "de"), ("ab " * 20_000, "fr")]


def test_phrases_and_scores(spark):
    rows = some_texts()
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "2 as text_id", "3 as phrase").repartition(4)
    want = {(lang, " ".join(w), len(w), n) for lang, f in counted_one_by_one(rows).items() for w, n in f.items() if n >= 12}
    assert {tuple(r) for r in phrase_counts(docs, 12).collect()} == want
    assert sorted(map(tuple, top_collocations(docs, 12, 80, 9).collect())) == collocations_one_by_one(rows, 12, 80, 9)
    assert top_collocations(docs.limit(0)).count() == 0


def test_fingerprints_depend_on_words_alone(monkeypatch):
    """Wherever a phrase stands, also beyond the bytes hashed at once."""
    monkeypatch.setattr(collocations, "HASHED", 64)
    texts = [b"a bc def", b"x " * 200 + b"A  BC\tdef ghi", b"", None, b"a. bc def"]
    runs = Runs.of(texts)
    word, found, tag = runs.fingerprints(3, np.zeros(5, np.uint64))
    same = [i for i in range(len(word)) if runs.words(int(word[i]), 3) == "a bc def"]
    assert len(same) == 2 and len(set(found[same].tolist())) == len(set(tag[same].tolist())) == 1
    assert len(set(found.tolist())) == len({runs.words(int(w), 3) for w in word})

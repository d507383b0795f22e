"""Ranks documents for queries by the words they share, straight from the text and without a document index.

An Aho-Corasick automaton of all query terms runs over every text once and reports each occurrence of each term. Terms
stand between guards in the automaton and in the text, so that only whole terms match. Its outputs lead to the queries
that hold the term. One scan counts documents and term frequencies, a second one scores; each task keeps the best
documents of every query only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from curvewise.llm.words import slices

#: Bytes of query texts that share an automaton, which takes some fifty times as much memory. More queries go in blocks.
QUERY_BYTES = 1_000_000
#: Scores that a task holds at once.
CELLS = 1 << 20
#: Everything but letters, digits and characters beyond ASCII becomes the guard, a space; A-Z become a-z.
_FOLDED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 0x20 for c in range(128)) + bytes(range(128, 256))


def guarded_terms(text: bytes | None) -> bytes:
    """UTF-8 text as terms with guards between them and at both ends."""
    return b" " + (text or b"").translate(_FOLDED) + b" "


@dataclass
class QueryTerms:
    """A block of queries: the automaton of their terms, and for each term the queries that hold it, and how often."""

    item_ids: list
    automaton: ahocorasick.Automaton
    n_terms: int
    first: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, queries: Iterable[tuple[object, str]]) -> QueryTerms:
        held = [(item_id, Counter(guarded_terms(text.encode()).split())) for item_id, text in queries]
        numbers = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in held))))}
        automaton = ahocorasick.Automaton()
        for term, n in numbers.items():
            automaton.add_word(f" {term.decode('latin-1')} ", n)
        automaton.make_automaton()
        found = sorted((numbers[term], i, repeats) for i, (_, terms) in enumerate(held) for term, repeats in terms.items())
        term, items, repeats = np.array(found, np.int64).reshape(-1, 3).T
        return cls([item_id for item_id, _ in held], automaton, len(numbers), np.searchsorted(term, np.arange(len(numbers) + 1)), items, repeats)

    def occurrences(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(number of terms of each text; text, term and count of each query term that a text holds)."""
        sizes, found = [], []
        for i, text in enumerate(texts):
            text = guarded_terms(text)
            sizes.append(len(text.split()))
            if sizes[-1] and self.n_terms:
                hits = np.fromiter(map(itemgetter(1), self.automaton.iter(text.decode("latin-1"))), np.int64)
                found.append(hits + i * self.n_terms)
        place, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        return np.array(sizes, np.int64), place // max(self.n_terms, 1), place % max(self.n_terms, 1), counts


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``docs`` (doc_id, text) that suit each query (item_id, text) best.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. A term counts the more, the
    fewer documents hold it, and the more often it stands in a document for the document's length. Equal scores rank by
    doc_id. Documents that share no term with a query aren't ranked for it. NULL and empty texts have no terms.
    Documents without a doc_id count in the statistics, but aren't ranked. A document given twice is ranked twice; a
    query given twice is ranked once. Different texts under one item_id are ranked apart. Other columns are ignored.
    """
    queries = queries.where("text is not null").select("item_id", "text").distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // QUERY_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, [_ranked(docs, queries.where(block == b).collect(), queries, k) for b in range(blocks)])


def _ranked(docs: DataFrame, block: list[Row], queries: DataFrame, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    terms = context.broadcast(QueryTerms.of(sorted(((r["item_id"], r["text"]) for r in block), key=str)))
    counted = docs.mapInArrow(lambda batches: _counts(batches, terms.value), "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r["term"]: r["n"] for r in counted.collect()}  # one row for each term of the block
    n_docs, n_words = counts.pop(-1, 0), counts.pop(-2, 0)
    weights = np.zeros(terms.value.n_terms, np.int64)
    for term, held in counts.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    weights = context.broadcast(weights)
    cells = CELLS
    best = docs.where("doc_id is not null").mapInArrow(
        lambda batches: _best(batches, terms.value, weights.value, n_docs, n_words, k, cells), "item int, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = docs.sparkSession.createDataFrame(list(enumerate(terms.value.item_ids)), f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _counts(batches, queries: QueryTerms):
    """For each term the documents that hold it; under -1 all documents with terms, under -2 all their terms."""
    held, n_docs, n_words = np.zeros(queries.n_terms, np.int64), 0, 0
    for batch in (part for whole in batches for part in slices(whole)):
        sizes, _, terms, _ = queries.occurrences(batch["text"].to_pylist())
        held += np.bincount(terms, minlength=queries.n_terms)
        n_docs, n_words = n_docs + int((sizes > 0).sum()), n_words + int(sizes.sum())
    terms = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([[-1, -2], terms]), pa.int32()), pa.array(np.concatenate([[n_docs, n_words], held[terms]]), pa.int64())], names=["term", "n"]
    )


def _best(batches, queries: QueryTerms, weights: np.ndarray, n_docs: int, n_words: int, k: int, cells: int):
    """The ``k`` best documents of the task for each query."""
    n_items = len(queries.item_ids)
    kept = np.zeros((3, 0), np.int64)  # query, document, score
    least = np.ones(n_items, np.int64)  # scores below it can't be among the best
    for batch in (part for whole in batches for part in slices(whole)):
        texts, ids = batch["text"].to_pylist(), batch["doc_id"].to_numpy()
        for low in range(0, len(texts), step := max(1, cells // max(n_items, 1))):
            sizes, doc, term, count = queries.occurrences(texts[low : low + step])
            length = np.array([75 + 25 * n * n_docs // max(n_words, 1) for n in sizes.tolist()], np.int64)
            value = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
            holders = queries.first[term + 1] - queries.first[term]
            at = np.repeat(queries.first[term] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
            scores = np.zeros((len(sizes), n_items), np.int64)
            np.add.at(scores, (np.repeat(doc, holders), queries.items[at]), np.repeat(value, holders) * queries.repeats[at])
            doc, item = np.nonzero(scores >= least)
            kept = np.hstack([kept, [item, ids[low : low + step][doc], scores[doc, item]]])
            if kept.shape[1] > 2 * k * n_items + cells // 8:
                kept, least = _first(kept, n_items, k)
    kept, _ = _first(kept, n_items, k)
    yield pa.RecordBatch.from_arrays([pa.array(kept[0], pa.int32()), pa.array(kept[1]), pa.array(kept[2])], names=["item", "doc_id", "score"])


def _first(kept: np.ndarray, n_items: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` rows of each query, and its lowest score that can still be among them."""
    kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
    place = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
    least = np.ones(n_items, np.int64)
    last = place == k - 1
    least[kept[0][last]] = kept[2][last]
    return kept[:, place < k], least

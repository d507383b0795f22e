"""Bounded samples of labelled documents for the classifiers that are trained here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of each class that a classifier learns from, and the longest text among them. Both bound the
#: memory of the training, whatever the input; longer texts are scored like any other.
PER_CLASS = 3000
LONGEST = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS) -> tuple[list[str], list[int]]:
    """Texts and their labels: of either class those with the ``per_class`` smallest hashes of doc_id.

    Held-out ids, NULL labels, and ids with two labels take no part.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("other")).where("y = other").select("doc_id", "y")
    chosen = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    texts = docs.where(F.length("text") <= LONGEST).select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = texts.groupBy("doc_id").agg(F.first("y").alias("y"), F.min("text").alias("text")).orderBy("doc_id").select("text", "y").collect()
    return [r["text"] for r in rows], [r["y"] for r in rows]

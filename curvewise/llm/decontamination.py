"""Finds benchmark passages in documents, also where words of them were replaced.

A spaced seed is the hash of the words at the marked places of a window; whatever stands at the other places is
ignored, so a replaced word spoils only the seeds that mark it. Seeds of benchmark items and of documents are
joined; around each hit the two texts are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.hash_filter import hash_filter, passes
from curvewise.llm.staging import measured, stage, text_key
from curvewise.llm.words import _FACTORS, hash_words, mix, slices

#: Marked places of the seed windows. Wherever a fifth of 8 to 17 words are replaced, a window with one of these masks
#: marks none of them.
MASKS = ("11011001", "10110011", "11101001", "10010111", "01101101", "01110101", "11011100")
SPAN = 8
#: Items of fewer words than a window are sought as a whole; those of fewer than this only as a whole document, since a
#: word or two stand in any text.
SHORTEST = 4
#: Bits of the filter that keeps most seeds of clean text from being shuffled: 2 MB, whatever the input.
FILTER_BITS = 1 << 24


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_same): benchmark passages in documents, one row for each pair.

    A leak is a run of ``min_words`` words or more (the whole item, if it is shorter) of which ``percent`` of 100
    or more equal the item's words at the same distance; it begins and ends with equal words, unless it is the whole item.
    Case and punctuation after words don't count. The longest run of a pair is given: where it begins in the document, its
    length, and how many of its words are equal. Items of fewer than 8 words must stand there unchanged, and those of
    fewer than 4 must be the whole document. Repeated rows of ``docs`` give repeated results. NULL or empty texts leak
    nothing.
    """
    keyed = docs.select("doc_id", text_key("text").alias("text_key"))
    found = leaked_texts(docs, benchmark, min_words, percent)
    return keyed.join(measured(found, "leaked-texts"), "text_key").drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, as ``benchmark_leaks`` finds them."""
    found = measured(leaked_texts(docs, benchmark, min_words, percent).select("text_key").distinct(), "leaked-texts")
    return docs.join(found, text_key(docs.text) == found.text_key, "left_anti")


def leaked_texts(docs: DataFrame, benchmark: DataFrame, min_words: int, percent: int) -> DataFrame:
    """The leaks of each distinct text, under its ``text_key``."""
    texts = docs.where("text is not null").select(text_key("text").alias("text_key"), "text")
    items = stage(benchmark.where("text is not null").select("item_id", "text").distinct().mapInArrow(_item_words, "item_id long, words array<long>"), "benchmark-words")
    seeds = stage(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "words").mapInArrow(_item_seeds, "seed long, at int, item long, item_id long, words array<long>"), "benchmark-seeds")
    bits = docs.sparkSession.sparkContext.broadcast(hash_filter(seeds, "seed", FILTER_BITS))
    short = [r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect()]  # seven at most

    hits = texts.mapInArrow(lambda batches: _document_seeds(batches, bits.value, short), "seed long, text_key binary, place long")
    lined_up = hits.join(measured(seeds.select("seed", "at", "item"), "seeds"), "seed").select("text_key", "item", (F.col("place") - F.col("at")).alias("shift")).distinct()
    words = seeds.where("seed is null").select("item", "item_id", "words")
    tries = lined_up.join(measured(words, "items"), "item").groupBy("text_key").agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("tries"))
    suspects = texts.join(measured(tries, "suspects"), "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("tries").alias("tries"))
    return suspects.mapInArrow(lambda batches: _compared(batches, min_words, percent), "text_key binary, item_id long, first_word long, n_words long, n_same long")


def _masks(n_words: int) -> tuple[str, ...]:
    """The masks for an item of ``n_words``; a short item is one window."""
    return MASKS if n_words >= SPAN else ("1" * n_words,)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed of the window that starts at each word."""
    n = max(len(words) - len(mask) + 1, 0)
    total = np.full(n, int(mask, 2), np.uint64)
    for i, marked in enumerate(mask):
        if marked == "1":
            total += words[i : i + n] * _FACTORS[i]
    return mix(total)


def _item_words(batches):
    for batch in batches:
        words = hash_words(batch["text"], punctuation=False)
        kept = np.flatnonzero(np.diff(words.first))
        lists = [words.hashes[words.first[i] : words.first[i + 1]].view(np.int64) for i in kept]
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(kept)).cast(pa.int64()), pa.array(lists, pa.list_(pa.int64()))], names=["item_id", "words"])


def _item_seeds(batches):
    """A row with the words of each item, and a row for each of its seeds."""
    for batch in batches:
        for item, item_id, words in zip(batch["item"].to_pylist(), batch["item_id"].to_pylist(), batch["words"]):
            values = words.values.to_numpy().view(np.uint64)
            masks = _masks(len(values))
            seeds = np.concatenate([_seeds(values, m) for m in masks]).view(np.int64)
            n = len(seeds) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([None, *seeds.tolist()], pa.int64()),
                pa.array([None, *np.tile(np.arange(len(values) - len(masks[0]) + 1), len(masks)).tolist()], pa.int32()),
                pa.array([item] * n, pa.int64()), pa.array([item_id] + [None] * (n - 1), pa.int64()),
                pa.array([words.as_py()] + [None] * (n - 1), pa.list_(pa.int64())),
            ], names=["seed", "at", "item", "item_id", "words"])


def _document_seeds(batches, bits: np.ndarray, short: list[int]):
    """Seeds of each new text that the benchmark may have; ``short`` are the lengths of its short items."""
    met: set[bytes] = set()
    for batch in (part for whole in batches for part in slices(whole)):
        new = [i for i, key in enumerate(batch["text_key"].to_pylist()) if not (key in met or met.add(key))]
        batch = batch.take(pa.array(new, pa.int64()))
        words = hash_words(batch["text"], punctuation=False)
        for mask in (*MASKS, *("1" * n for n in short)):
            seeds = _seeds(words.hashes, mask)
            at = np.flatnonzero(passes(bits, seeds))
            row = np.searchsorted(words.first, at, side="right") - 1
            inside = at + len(mask) <= words.first[row + 1]
            if len(mask) < SHORTEST:
                inside &= np.diff(words.first)[row] == len(mask)
            at, row = at[inside], row[inside]
            yield pa.RecordBatch.from_arrays([pa.array(seeds[at].view(np.int64)), batch["text_key"].take(pa.array(row)), pa.array(at - words.first[row])], names=["seed", "text_key", "place"])


def longest_alike(same: np.ndarray, percent: int) -> tuple[int, int]:
    """(start, end) of the longest run of ``same`` that begins and ends true, with ``percent`` of 100 or more true.

    (0, 0) if there is none.
    """
    if not same.any():
        return 0, 0
    balance = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    lowest = np.minimum.accumulate(np.where(same, balance[:-1], balance.max() + 1))
    start = np.searchsorted(-lowest, -balance[1:])  # the first true place from where the balance didn't fall
    length = np.where(same, np.arange(1, len(same) + 1) - start, 0)
    end = int(np.argmax(length))
    return int(start[end]), end + 1


def _compared(batches, min_words: int, percent: int):
    for batch in (part for whole in batches for part in slices(whole)):
        words = hash_words(batch["text"], punctuation=False)
        rows = []
        for i, (key, tries) in enumerate(zip(batch["text_key"].to_pylist(), batch["tries"])):
            own, best = words.hashes[words.first[i] : words.first[i + 1]].view(np.int64), {}
            for one in tries:
                item_id, shift, item = one["item_id"].as_py(), one["shift"].as_py(), one["words"].values.to_numpy()
                low, high = max(0, -shift), min(len(item), len(own) - shift)
                same = own[low + shift : high + shift] == item[low:high]
                whole = len(same) == len(item) and 100 * same.sum() >= (percent if len(item) >= SPAN else 100) * len(item)
                start, end = (0, len(item)) if whole else longest_alike(same, percent)
                if whole or end - start >= max(min_words, SPAN):
                    best[item_id] = max(best.get(item_id, (0,)), (end - start, int(same[start:end].sum()), -(low + shift + start)))
            rows += [(key, item_id, -at, n, equal) for item_id, (n, equal, at) in best.items()]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["text_key", "item_id", "first_word", "n_words", "n_same"])

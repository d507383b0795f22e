"""Finds phrases whose words stand together more often than their parts lead to expect.

Every run of one to four words has a fingerprint that NumPy takes from prefix sums of a polynomial (Rabin and Karp), for
all runs of a text at once. Tasks count fingerprints in a slice of text, and a shuffle adds the counts up, with a pointer
to one occurrence. Only fingerprints that are frequent are then looked up in the texts: their words are read at the
pointer and hashed again, so that a pointer that leads to other words is found out. Runs of three and four words are
counted only where all pairs of words in them are frequent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvewise.llm.hash_filter import hash_filter, passes
from curvewise.llm.staging import measured, stage
from curvewise.llm.words import mix, slices

LONGEST = 4
#: Bytes of text whose fingerprints a task counts at once, and bytes whose words it hashes at once.
COUNTED = 1 << 22
HASHED = 1 << 20
#: Bits of the filter of frequent pairs: 16 MB, whatever the input. A fuller filter lets more runs through.
FILTER_BITS = 1 << 27
#: A pointer holds 32 bits of a text's number, 30 bits of the place in it, and the number of words less one.
PLACE_BITS = 30
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_TAG_STEP = 0xC2B2AE3D27D4EB4F
_TAG_BACK = pow(_TAG_STEP, -1, 1 << 64)
#: 0 for bytes of words, 1 for spaces, 2 for marks that end a piece of text.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_CODES = np.random.default_rng(20250117).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_WORDS = r"[^\x20\x09.,;:!?\x0A-\x0D]+"


def _powers(step: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, step, np.uint64)]), dtype=np.uint64)


def _spans(values: np.ndarray, low: np.ndarray, high: np.ndarray, step: int, back: int) -> np.ndarray:
    """A polynomial of ``values[low:high]`` for each pair of ends, whatever stands before ``low``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(step, len(values))[:-1], dtype=np.uint64)])
    return (sums[high] - sums[low]) * _powers(back, len(values))[low]


@dataclass
class Runs:
    """The words of some texts: where each begins and ends, its piece of text and its hash."""

    data: np.ndarray
    first: np.ndarray
    low: np.ndarray
    high: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Runs:
        texts = [t or b"" for t in texts]
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)  # a mark after each text keeps it apart
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kind == 0, [False]])))
        low, high = edges[::2], edges[1::2]
        hashes = [np.zeros(0, np.uint64)]
        for some in np.split(np.arange(len(low)), np.searchsorted(low, np.arange(HASHED, len(data), HASHED))):
            if len(some):
                start, end = low[some[0]], high[some[-1]]
                hashes.append(mix(_spans(_CODES[data[start:end]], low[some] - start, high[some] - start, _STEP, _BACK)))
        return cls(data, first, low, high, np.searchsorted(np.flatnonzero(kind == 2), low), np.concatenate(hashes))

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, self.low[word], side="right") - 1

    def fingerprints(self, n: int, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, fingerprint, tag) of each run of ``n`` words in a piece; a tag tells runs of one fingerprint apart."""
        word = np.arange(len(self.low) - n + 1) if len(self.low) >= n else np.zeros(0, np.int64)
        word = word[self.piece[word] == self.piece[word + n - 1]]
        salt = langs[self.text_of(word)] + np.uint64(n)
        both = [mix(_spans(self.hashes, word, word + n, s, b) + salt) for s, b in ((_STEP, _BACK), (_TAG_STEP, _TAG_BACK))]
        return word, both[0], both[1] >> np.uint64(32)

    def words(self, word: int, n: int) -> str:
        """The run as text, with single spaces and a-z for A-Z."""
        return b" ".join(self.data[a:b].tobytes().lower() for a, b in zip(self.low[word : word + n], self.high[word : word + n])).decode()



def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """(lang, phrase, n_words, n): every run of one to four words that stands ``least`` times or more in texts of a language.

    ``docs`` has text and lang; a NULL lang is ``und``. A-Z count as a-z. ``.,;:!?`` and line ends part the text, and
    phrases don't reach across; words are runs of anything but spaces and tabs. Overlapping occurrences count.
    """
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = docs.where("text is not null").select(
        lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.shiftrightunsigned(F.xxhash64("text", lang), 32).alias("text_id"), F.col("text").cast("binary").alias("text")
    )
    kinds = "fingerprint long, tag long, n long, at long"

    def frequent(sizes: tuple[int, ...], pairs: np.ndarray | None) -> DataFrame:
        bits = docs.sparkSession.sparkContext.broadcast(pairs)
        counted = texts.select("lang_key", "text_id", "text").mapInArrow(lambda batches: _counted(batches, sizes, bits.value), kinds)
        return stage(counted.groupBy("fingerprint", "tag").agg(F.sum("n").alias("n"), F.min("at").alias("at")).where(F.col("n") >= least), "frequent-runs")

    short = frequent((1, 2), None)
    pairs = hash_filter(short.where(F.col("at").bitwiseAND(3) == 1), "fingerprint", FILTER_BITS)
    found = short.union(frequent((3, 4), pairs))
    wanted = found.groupBy(F.shiftrightunsigned("at", PLACE_BITS + 2).alias("text_id")).agg(F.collect_list(F.struct("fingerprint", "tag", "n", "at")).alias("runs"))
    pointed = texts.join(measured(wanted, "pointers"), "text_id").groupBy("text_id", "lang", "lang_key", F.md5("text").alias("key")).agg(F.first("text").alias("text"), F.first("runs").alias("runs"))
    read = pointed.select("lang", "lang_key", "text", "runs").mapInArrow(_phrases, "lang string, phrase string, n_words int, n long")
    return stage(read.distinct(), "phrases")


def _langs(batch: pa.RecordBatch) -> np.ndarray:
    return batch["lang_key"].to_numpy().view(np.uint64) << np.uint64(3)


def _counted(batches, sizes: tuple[int, ...], pairs: np.ndarray | None):
    """Fingerprints of a slice of text with their counts, and the lowest pointer to an occurrence."""
    for batch in (part for whole in batches for part in slices(whole, COUNTED)):
        runs, langs = Runs.of(batch["text"].to_pylist()), _langs(batch)
        if pairs is not None:
            word, found, _ = runs.fingerprints(2, langs)
            frequent = np.zeros(len(runs.low) + LONGEST, bool)
            frequent[word] = passes(pairs, found)
        for n in sizes:
            word, found, tag = runs.fingerprints(n, langs)
            if pairs is not None:
                kept = np.logical_and.reduce([frequent[word + i] for i in range(n - 1)])
                word, found, tag = word[kept], found[kept], tag[kept]
            text = runs.text_of(word)
            at = batch["text_id"].to_numpy()[text] << PLACE_BITS + 2 | (runs.low[word] - runs.first[text]) << 2 | n - 1
            order = np.argsort(found)
            found, tag, at = found[order], tag[order], at[order]
            new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (tag[1:] != tag[:-1])])[: len(found)])
            if len(new):
                columns = found[new].view(np.int64), tag[new].view(np.int64), np.diff(new, append=len(found)), np.minimum.reduceat(at, new)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fingerprint", "tag", "n", "at"])


def _phrases(batches):
    """The words at each pointer, if they have its fingerprint."""
    for batch in (part for whole in batches for part in slices(whole)):
        runs, langs, rows = Runs.of(batch["text"].to_pylist()), _langs(batch), []
        text = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["runs"]).to_numpy())
        wanted = {f: batch["runs"].flatten().field(f).to_numpy() for f in ("fingerprint", "tag", "n", "at")}
        place = runs.first[text] + (wanted["at"] >> 2 & (1 << PLACE_BITS) - 1)
        names = batch["lang"].to_pylist()
        for n in range(1, LONGEST + 1):
            word, found, tag = runs.fingerprints(n, langs)
            some = np.flatnonzero((wanted["at"] & 3) + 1 == n)
            at = np.searchsorted(runs.low[word], place[some])
            some, at = some[at < len(word)], at[at < len(word)]
            same = (runs.low[word[at]] == place[some]) & (found[at].view(np.int64) == wanted["fingerprint"][some]) & (tag[at].view(np.int64) == wanted["tag"][some])
            rows += [(names[text[i]], runs.words(w, n), n, int(wanted["n"][i])) for i, w in zip(some[same].tolist(), word[at[same]].tolist())]
        columns = list(zip(*rows)) or [()] * 4
        kinds = pa.string(), pa.string(), pa.int32(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "phrase", "n_words", "n"])


def _exact(n: str | Column) -> Column:
    return (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)")


def top_collocations(docs: DataFrame, least: int = 30, percent: int = 80, k: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``k`` strongest phrases of two to four words of each language.

    ``a`` is how often the phrase stands in the texts, ``least`` at least. Cut in two, its parts stand there ``l`` and
    ``r`` times, and two million times ``a / (l + r)``, rounded down, says how firmly they hold together; the loosest cut
    is the phrase's ``score``. ``n`` counts all words of the language. A phrase goes if a longer one that holds it is
    ``percent`` of 100 as frequent or more. Equal scores rank by ``a``, then by phrase. Texts are read as by
    ``phrase_counts``; NULL and empty texts have no phrases, and repeated rows count each time. Other columns are ignored.
    """
    counts = phrase_counts(docs, least)
    part = lambda low, high: F.array_join(F.slice(F.split("phrase", " "), low, high), " ")
    phrases = counts.where("n_words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "a", "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("n_words") - F.col("cut"))})
    parts = measured(counts.where(F.col("n_words") < LONGEST).select("lang", "phrase", "n"), "phrase-parts")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0))) as long)"))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("loosest")).select("lang", "phrase", "a", "loosest.*")

    # A phrase two words longer that is frequent enough has a part between the two that is so as well.
    inner = F.explode(F.array(part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1)))
    longer = phrases.where("n_words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * percent))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= k)
    totals = docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(F.sum(F.regexp_count("text", F.lit(_WORDS))).cast("long").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

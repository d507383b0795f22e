"""Near-duplicate groups by SuperMinHash signatures, banding, verification and union-find.

In SuperMinHash every element of a set ranks all slots of the signature in a random order of its own; a slot keeps the
lowest rank it gets, with a random fraction behind it. The ranks of one element are all different, which makes
signatures less noisy than independent hashes. Ranks are dealt level by level for all elements at once, and a set stops
as soon as each of its slots is taken, since later levels can only be higher.

Sets with an equal band of slots are candidates. A band can hold a third of all documents, so its members are not
paired with each other: each is compared with the band's hub, the member that meets most others, over the whole sets.
Bands whose other members are not all in one group after that get the next hub, and what a few rounds leave apart is
compared exactly in blocks of bounded size. So the number of comparisons follows the number of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.graph import components
from curvewise.llm.near_duplicates import compare_blocks, set_fingerprint
from curvewise.llm.staging import measured, stage, text_key
from curvewise.llm.words import hash_words, mix, shingle_sets, slices, table_shingle_sets

#: A pair with 80 of 100 shingles in common has 32 chances of 0.41 to agree in a band, and misses all in 1 of 20 million.
BANDS = 32
BAND_SLOTS = 4
#: Rounds of comparisons with hubs before the rest is compared in blocks.
HUB_ROUNDS = 3
#: Members that meet a copy of their hub in one task, and the rows and shingles of a task.
HUB_MEMBERS = 256
TASK_ROWS = 1024
TASK_SHINGLES = 1_000_000
_FREE = np.uint64((1 << 64) - 1)
_PROFILE = "doc_id long, text_key binary, n_shingles long, set_id long, bands array<long>"


def super_min_hash(sets: list[np.ndarray], slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """The signature of each set of 64-bit hashes, one row each; an empty set has no slot taken."""
    sizes = np.array([len(s) for s in sets], np.int64)
    signature = np.full((len(sets), slots), _FREE, np.uint64)
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = None  # of the slots, for each element; the first rank needs none
    for level in range(slots):
        chance = mix(values + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF))
        pick = level + ((chance & np.uint64(0xFFFFFFFF)) * np.uint64(slots - level) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            at = np.arange(len(values))
            slot = order[at, pick].astype(np.int64)
            order[at, pick] = order[at, level]
        np.minimum.at(signature.reshape(-1), owner * slots + slot, np.uint64(level << 32) | chance >> np.uint64(32))
        unfinished = (signature == _FREE).any(axis=1)[owner]
        if not unfinished.any():
            break
        values, owner = values[unfinished], owner[unfinished]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16 if slots > 256 else np.uint8), (len(values), 1))
            order[np.arange(len(values)), pick[unfinished]] = 0
        else:
            order = order[unfinished]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::BAND_SLOTS])
    return keys


def min_hash_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of ``width``-word shingles, which
    the whole sets confirm. ``component_id`` is the smallest doc_id reachable by links, and ``kept`` marks the documents
    that have it. Documents without words (NULL or blank text) link with nothing and are kept. A repeated row comes
    back as often as it is given. Rows whose doc_id is NULL take part; they are kept only if no row of their group has a
    doc_id. Other columns of ``docs`` are ignored. An empty table gives an empty result. ``percent`` below 80 finds
    fewer of the weakest links, since the bands are set for 80.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key("text").alias("text_key"), "text")
    profile = stage(docs.mapInArrow(lambda batches: _profiles(batches, width), _PROFILE), "signatures")
    rows = profile.select("doc_id", "n_shingles", "set_id")
    sets = profile.where("bands is not null").groupBy("set_id").agg(F.min(F.struct("text_key", "n_shingles", "bands")).alias("one")).select("set_id", "one.*")
    bands = sets.select("set_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = stage(bands.join(measured(shared, "shared-bands"), "band"), "met-bands")
    groups = _groups(docs, met, sets.select("set_id", "text_key", "n_shingles"), width, percent)

    rows = rows.join(groups, rows.set_id == groups.node, "left").select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("set_id"))
    first = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(measured(first.drop("n"), "smallest-ids"), "set_id", "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _profiles(batches, width: int):
    """A row for each document; the bands stand only at the first row of each set in a task."""
    met: set[int] = set()
    for batch in (part for whole in batches for part in slices(whole)):
        sets = shingle_sets(hash_words(batch["text"]), width)
        ids = [set_fingerprint(s) for s in sets]
        new = {i: n for n, i in reversed(list(enumerate(ids))) if i is not None and i not in met}
        met.update(new)
        places = sorted(new.values())
        keys = band_keys(super_min_hash([sets[n] for n in places])).view(np.int64)
        bands: list[np.ndarray | None] = [None] * len(sets)
        for n, own in zip(places, keys):
            bands[n] = own
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_shingles", "set_id", "bands"],
        )


def _groups(docs: DataFrame, met: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, root) of the sets that link, from the sets that ``met`` (band, set_id, n) in bands of ``n``."""
    fullness = measured(met.groupBy("set_id").agg(F.sum("n").alias("fullness")), "fullness")
    sets = stage(sets.join(fullness, "set_id", "left_semi"), "candidate-sets")
    met = met.select("band", "set_id").join(fullness, "set_id").withColumn("root", F.col("set_id"))
    links = roots = None
    for _ in range(HUB_ROUNDS):
        hubs = met.groupBy("band").agg(F.max(F.struct("fullness", "set_id", "root")).alias("hub")).select("band", F.col("hub.set_id").alias("hub"), F.col("hub.root").alias("hub_root"))
        met = stage(met.join(measured(hubs, "hubs"), "band").where("set_id <> hub"), "band-members")
        found = _confirmed(docs, met.where("root <> hub_root").select("set_id", "hub").distinct(), sets, width, percent)
        links = found if links is None else links.union(found)
        if roots is None or not found.isEmpty():
            roots = measured(components(links), "roots")
        met = met.select("band", "set_id", "fullness").join(roots, met.set_id == roots.node, "left").select("band", "set_id", "fullness", F.coalesce("root", "set_id").alias("root"))
        apart = met.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
        met = stage(met.join(measured(apart, "open-bands"), "band", "left_semi"), "band-members")
        if met.isEmpty():
            return roots
    first = met.groupBy("band").agg(F.min("set_id").alias("a"))
    blocks = components(met.join(measured(first, "first-members"), "band").select("a", F.col("set_id").alias("b")))
    members = stage(blocks.join(sets, blocks.node == sets.set_id).select("set_id", "root", "text_key", "n_shingles"), "blocks")
    rest = compare_blocks(docs, members, width, percent).select(F.col("node").alias("a"), F.col("root").alias("b"))
    return measured(components(links.union(rest)), "roots")


def _confirmed(docs: DataFrame, pairs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) of the ``pairs`` (set_id, hub) that link. Members meet their hub in tasks of bounded size."""
    pairs = stage(pairs, "hub-pairs")
    counts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_MEMBERS).cast("int").alias("parts"))
    counts = measured(counts, "hub-sizes")
    members = pairs.join(counts, "hub").select("hub", "set_id", F.pmod(F.xxhash64("set_id"), "parts").cast("int").alias("part"))
    copies = counts.select("hub", F.col("hub").alias("set_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    placed = stage(members.union(copies).join(sets, "set_id"), "hub-tasks")
    size = placed.agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).first()
    tasks = max(1, -(-size["n"] // TASK_ROWS), -(-(size["total"] or 0) // TASK_SHINGLES))
    task = F.pmod(F.xxhash64("hub", "part"), F.lit(tasks))
    places = measured(placed.groupBy("text_key").agg(F.collect_list(F.struct(task.alias("task"), "hub", "set_id")).alias("at")), "places")
    texts = docs.join(places, "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("at").alias("at"))
    texts = texts.select("text", F.explode("at").alias("at")).select("text", "at.*")

    def compared(table: pa.Table) -> pa.Table:
        ids, hubs = (table[c].to_numpy() for c in ("set_id", "hub"))
        own = table_shingle_sets(table, width)
        linked = np.zeros(len(ids), bool)
        for hub in np.flatnonzero(ids == hubs)[np.unique(hubs[ids == hubs], return_index=True)[1]]:
            some = np.flatnonzero((hubs == ids[hub]) & (ids != hubs))
            linked[some] = _links_with(own[hub], [own[i] for i in some], percent)
        return pa.table({"a": ids[linked], "b": hubs[linked]})

    return stage(texts.groupBy("task").applyInArrow(compared, "a long, b long"), "links")


def _links_with(hub: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``others`` have enough elements in common with ``hub``; all are sorted sets."""
    sizes = np.array([len(o) for o in others], np.int64)
    flat = np.concatenate([np.zeros(0, np.uint64), *others])
    same = hub[np.minimum(np.searchsorted(hub, flat), len(hub) - 1)] == flat
    common = np.bincount(np.repeat(np.arange(len(others)), sizes), same, len(others)).astype(np.int64)
    return (100 + percent) * common >= percent * (sizes + len(hub))

"""Groups of documents whose sets of word shingles have a high Jaccard similarity, found exactly.

Documents are the rows and shingles the columns of a sparse 0/1 matrix; the overlap counts of all pairs are
that matrix times its transpose. Three facts keep the product small:

* equal sets are one row, however many documents share them;
* of two rows that reach the threshold, each lacks at most ``apart`` columns of the other, a number that follows
  from its size. So among the rarest ``apart + m`` columns of either, ``m`` are the same. Rows that share fewer with
  every other need no product, and the others form blocks outside which no pair can reach the threshold;
* within a block, pairs whose overlap stays below the bound that their two sizes set are discarded.

Blocks are multiplied in tasks of bounded size; a block that is too large is cut into parts and every two
parts meet in a task. A task returns links that span its groups, never all pairs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.graph import components
from curvewise.llm.hash_filter import hash_filter, passes
from curvewise.llm.staging import measured, stage, text_key
from curvewise.llm.words import hash_words, mix, shingle_sets, slices, table_shingle_sets

#: Counters of the table that orders shingles from rare to common. Any table gives right results.
COUNTERS = 1 << 20
CHUNK = 1 << 16
#: Bits of the filter of shared columns: 16 MB, whatever the input. A fuller filter lets more columns through.
FILTER_BITS = 1 << 27
#: Sets that share a column of at most so many are counted pair by pair.
FEW_SETS = 8
#: Rows and set elements that one task multiplies.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1_000_000
_PROFILE = "doc_id long, text_key binary, n_shingles long, set_id long, chunk int, counts binary"


def near_duplicate_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of ``width``-word shingles.
    ``component_id`` is the smallest doc_id reachable by links. Documents without words (NULL or blank text)
    link with nothing. A repeated row comes back as often as it is given. Rows whose doc_id is NULL take part;
    their component_id is NULL if no row of the group has a doc_id. An empty table gives an empty result.
    """
    return near_duplicate_texts(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def near_duplicate_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``near_duplicate_groups`` with the ``text_key`` of each row, and ``first_key``, that of its group's first row.

    The first row has the smallest doc_id, and the smallest text_key if several texts have that doc_id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key("text").alias("text_key"), "text")
    profile = stage(docs.mapInArrow(lambda batches: _profiles(batches, width), _PROFILE), "shingle-sets")
    rows = profile.where("chunk is null").select("doc_id", "text_key", "n_shingles", "set_id")
    order = spark.sparkContext.broadcast(_shingle_counts(profile.where("chunk is not null")))

    columns = "column long, set_id long, band int, least int"
    rare = docs.select("text").mapInArrow(lambda batches: _rare_columns(batches, width, percent, order.value), columns)
    shared = rare.groupBy("column").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last").select("column", "a")
    shared = measured(shared.select("column"), "shared-columns")
    # The columns are many and most stand alone, so they are computed again rather than stored, and most are left out.
    bits = spark.sparkContext.broadcast(hash_filter(shared, "column", FILTER_BITS))
    rare = docs.select("text").mapInArrow(lambda batches: _rare_columns(batches, width, percent, order.value, bits.value), columns)
    met = stage(rare.join(shared, "column"), "met-columns")
    enough = met.groupBy("set_id", "band").agg(F.count("*").alias("n"), F.first("least").alias("least")).where("n >= least").select("set_id", "band")
    met = stage(met.join(measured(enough, "candidates"), ["set_id", "band"], "left_semi"), "candidate-columns")
    blocks = components(_possible_links(met))

    sets = rows.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("text_key", "n_shingles")).alias("one"))
    members = stage(blocks.join(sets, blocks.node == sets.set_id).select("set_id", "root", "one.*"), "blocks")
    links = compare_blocks(docs, members, width, percent)
    inside = links.where("not cut").select("node", "root")
    groups = inside.union(components(links.where("cut").select(F.col("node").alias("a"), F.col("root").alias("b"))))

    rows = rows.join(measured(groups, "groups"), rows.set_id == F.col("node"), "left").select("doc_id", "text_key", "n_shingles", F.coalesce("root", "set_id").alias("set_id"))
    one = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key")))
    first = rows.where("set_id is not null").groupBy("set_id").agg(one.alias("one"), F.count("*").alias("n")).where("n > 1")
    first = first.select("set_id", F.col("one.doc_id").alias("component_id"), F.col("one.text_key").alias("first_key"))
    rows = rows.join(measured(first, "smallest-ids"), "set_id", "left")
    return rows.select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("first_key", "text_key").alias("first_key"))


def _profiles(batches, width: int):
    """A row for each document, and at the end the counts of all shingles met, in chunks."""
    counts = np.zeros(COUNTERS, np.uint32)
    for batch in (part for whole in batches for part in slices(whole)):
        sets = shingle_sets(hash_words(batch["text"]), width)
        for some in sets:
            np.add.at(counts, some & np.uint64(COUNTERS - 1), 1)
        yield _profile_rows(
            len(sets), doc_id=batch["doc_id"], text_key=batch["text_key"], n_shingles=pa.array([len(s) for s in sets], pa.int64()),
            set_id=pa.array([set_fingerprint(s) for s in sets], pa.int64()),
        )
    for i, part in enumerate(np.split(counts, COUNTERS // CHUNK)):
        if part.any():
            yield _profile_rows(1, chunk=pa.array([i], pa.int32()), counts=pa.array([zlib.compress(part.tobytes(), 1)], pa.binary()))


def _profile_rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "text_key": pa.binary(), "n_shingles": pa.int64(), "set_id": pa.int64(), "chunk": pa.int32(), "counts": pa.binary()}
    return pa.RecordBatch.from_arrays([columns[k] if k in columns else pa.nulls(n, kind) for k, kind in kinds.items()], names=list(kinds))


def set_fingerprint(shingles: np.ndarray) -> int | None:
    """A 64-bit fingerprint of the set."""
    if not len(shingles):
        return None
    both = np.array([np.add.reduce(mix(shingles)), np.bitwise_xor.reduce(shingles)]) + np.uint64(len(shingles))
    return int(mix(mix(both[:1]) + both[1:]).view(np.int64)[0])


def _shingle_counts(chunks: DataFrame) -> np.ndarray:
    """COUNTERS counts over all documents: 4 MB, whatever the input."""

    def added(frame):
        total = sum(np.frombuffer(zlib.decompress(c), np.uint32).astype(np.uint64) for c in frame["counts"])
        total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        return frame.head(1).assign(counts=[zlib.compress(total.tobytes(), 1)])[["chunk", "counts"]]

    some = chunks.select("chunk", (F.xxhash64("counts") % 64).alias("salt"), "counts").groupBy("chunk", "salt").applyInPandas(added, "chunk int, counts binary")
    counts = np.zeros(COUNTERS, np.uint32)
    for row in some.groupBy("chunk").applyInPandas(added, "chunk int, counts binary").collect():
        counts[row["chunk"] * CHUNK : (row["chunk"] + 1) * CHUNK] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    return counts


def _apart(n: int, percent: int) -> int:
    """How many of ``n`` shingles a partner may lack."""
    return n - -(-percent * n // 100)


def _in_common(n: int, percent: int) -> int:
    """How many of its rarest columns a set of ``n`` shingles must find again in a partner."""
    return min(_apart(n, percent) // 2 + 1, n - _apart(n, percent))


def _rare_columns(batches, width: int, percent: int, counts: np.ndarray, shared: np.ndarray | None = None):
    """The rarest columns of each new set, apart by size: sets that link differ little in size.

    Sizes fall into bands whose ends are a factor of 2 apart; a set near the upper end also enters the next band.
    With ``shared``, a filter of the columns that several sets have, most others are left out.
    """
    met: set[int] = set()
    for batch in (part for whole in batches for part in slices(whole)):
        columns, owners, bands_of, least_of = [], [], [], []
        for shingles in shingle_sets(hash_words(batch["text"]), width):
            set_id = set_fingerprint(shingles)
            if set_id is None or set_id in met:
                continue
            met.add(set_id)
            n = len(shingles)
            kept = _apart(n, percent) + _in_common(n, percent)
            least = _in_common(-(-percent * n // 100), percent)  # as the smallest possible partner has it
            common = counts[shingles & np.uint64(COUNTERS - 1)]
            if kept < n:
                shingles = shingles[np.lexsort((shingles, common))[:kept]]
            bands = {n.bit_length(), (n * 100 // percent).bit_length()}
            for band in bands:
                found = mix(shingles + np.uint64(band))
                if shared is not None:
                    found = found[passes(shared, found)]
                columns.append(found.view(np.int64))
                owners.append(np.full(len(found), set_id, np.int64))
                bands_of.append(np.full(len(found), band, np.int32))
                least_of.append(np.full(len(found), least, np.int32))
        if columns:
            arrays = [pa.array(np.concatenate(c)) for c in (columns, owners, bands_of, least_of)]
            yield pa.RecordBatch.from_arrays(arrays, names=["column", "set_id", "band", "least"])


def _possible_links(met: DataFrame) -> DataFrame:
    """(a, b) links of sets whose components hold every two sets that can reach the threshold.

    ``met`` says which sets have which columns; two sets that link share ``least`` columns of a band. A long text
    shares columns with many others by chance, but only a few with each, so the sets of a column that few have are
    counted pair by pair. A column of many sets links them all, but those that share too few columns even with it.
    """
    sizes = met.groupBy("column").agg(F.count("*").alias("n"))
    few = met.join(sizes.where(F.col("n").between(2, FEW_SETS)).select("column"), "column")
    few = few.groupBy("column").agg(F.first("band").alias("band"), F.collect_list(F.struct("set_id", "least")).alias("sets"))
    few = few.select("band", F.sort_array("sets").alias("sets")).select("band", "sets", F.posexplode("sets").alias("i", "one"))
    few = few.select("band", "one", F.explode(F.slice("sets", F.col("i") + 2, F.lit(FEW_SETS))).alias("other")).where("one.set_id < other.set_id")
    pairs = few.groupBy(F.col("one.set_id").alias("a"), F.col("other.set_id").alias("b"), "band").agg(
        F.count("*").alias("n"), F.min(F.least("one.least", "other.least")).alias("least")
    )
    pairs = stage(pairs, "pairs")
    many = stage(met.join(sizes.where(F.col("n") > FEW_SETS).select("column"), "column"), "common-columns")
    most = many.groupBy("set_id", "band").agg(F.count("*").alias("n"), F.first("least").alias("least"))
    best = pairs.select(F.col("a").alias("set_id"), "band", "n").union(pairs.select("b", "band", "n")).groupBy("set_id", "band").agg(F.max("n").alias("best"))
    most = most.join(best, ["set_id", "band"], "left").where(F.col("n") + F.coalesce("best", F.lit(0)) >= F.col("least"))
    many = many.join(measured(most.select("set_id", "band"), "common-sets"), ["set_id", "band"], "left_semi")
    first = many.groupBy("column").agg(F.min("set_id").alias("a"))
    return pairs.where("n >= least").select("a", "b").union(many.join(first, "column").select("a", F.col("set_id").alias("b")))


def compare_blocks(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, root, cut) links that span the groups found in each task; ``cut``: the block has several tasks."""
    sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    sizes = sizes.withColumn("parts", F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int"))
    sizes = stage(sizes, "block-sizes")
    small = sizes.where("parts = 1").agg(F.sum("n"), F.sum("total")).first()
    tasks = max(1, -(-(small[0] or 0) // BLOCK_ROWS), -(-(small[1] or 0) // BLOCK_SHINGLES))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    other = F.explode(F.expr("filter(sequence(0, parts - 1), x -> x <> part)"))
    routed = members.join(sizes.select("root", "parts"), "root").withColumn("part", part)
    alone = routed.where("parts = 1").select("text_key", F.lit(False).alias("cut"), F.pmod(F.xxhash64("root"), F.lit(tasks)).alias("block"), F.lit(0).alias("i"), F.lit(0).alias("j"))
    pairs = routed.where("parts > 1").select("text_key", F.lit(True).alias("cut"), F.col("root").alias("block"), "part", other.alias("other"))
    pairs = pairs.select("text_key", "cut", "block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    places = measured(alone.union(pairs).groupBy("text_key").agg(F.collect_list(F.struct("cut", "block", "i", "j")).alias("at")), "places")
    texts = docs.join(places, "text_key").select("text_key", "text", "at")
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text"), F.first("at").alias("at")).select("text", F.explode("at").alias("at")).select("text", "at.*")

    def linked(table: pa.Table) -> pa.Table:
        sets = {set_fingerprint(s): s for s in table_shingle_sets(table, width)}
        ids = np.array(sorted(sets), np.int64)
        root = ids[linked_rows([sets[i] for i in ids.tolist()], percent)]
        return pa.table({"node": ids, "root": root, "cut": pa.array([table["cut"][0].as_py()] * len(ids), pa.bool_())})

    return stage(texts.groupBy("cut", "block", "i", "j").applyInArrow(linked, "node long, root long, cut boolean"), "products")


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one in its group, by exact overlap counts of all pairs."""
    m, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    rows = np.repeat(np.arange(m), sizes)[order]
    flat = flat[order]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    counts = np.diff(starts, append=len(flat))
    overlap = np.zeros((m, m), np.float32)
    for n in range(2, min(8, int(counts.max())) + 1):  # columns with few rows: one pair after the other
        held = rows[starts[counts == n][:, None] + np.arange(n)]
        for i in range(n):
            for j in range(i + 1, n):
                np.add.at(overlap, (held[:, i], held[:, j]), 1)
    overlap += overlap.T
    common = np.flatnonzero(counts > 8)
    for low in range(0, len(common), 2048):  # the others: dense blocks of columns
        some = common[low : low + 2048]
        entries = np.repeat(starts[some] - np.cumsum(counts[some]) + counts[some], counts[some]) + np.arange(counts[some].sum())
        block = np.zeros((m, len(some)), np.float32)
        block[rows[entries], np.repeat(np.arange(len(some)), counts[some])] = 1
        overlap += block @ block.T
    link = (100 + percent) * overlap.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(link, True)
    root = np.arange(m)
    while True:
        lower = np.where(link, root[None, :], m).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower

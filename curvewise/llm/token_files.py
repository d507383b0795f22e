"""Token ids of a corpus in files that are searched without being unpacked.

A file holds one shard: the wavelet matrix of its ids, one plane of bits for each binary digit, from the highest to
the lowest. Before each lower plane the ids are parted by the digit above, zeros first. With counts of ones along the
planes this finds the id at a place, counts an id in a range, and finds its nth occurrence, each in as many steps as
ids have digits. Spark writes and reads the shards as Parquet, so they can lie in any store.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvewise.llm.bpe import word_end_codec
from curvewise.llm.staging import measured

#: A shard is closed when it has this many ids.
SHARD_TOKENS = 1 << 20
#: Bits between two stored counts of ones.
STRIDE = 512
SCHEMA = "part int, shard int, n_tokens long, doc_ids binary, lengths binary, planes array<binary>, ones array<binary>"


@dataclass
class WaveletMatrix:
    """Packed planes, highest digit first, and the number of ones before every STRIDE-th bit."""

    size: int
    planes: list[np.ndarray]
    ones: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        planes, ones = [], []
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in range(digits - 1, -1, -1):
            bits = (ids >> digit & 1).astype(bool)
            planes.append(np.packbits(bits, bitorder="little"))
            whole = np.pad(planes[-1], (0, -len(planes[-1]) % (STRIDE // 8))).reshape(-1, STRIDE // 8)
            ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(whole).sum(axis=1, dtype=np.uint32))]).astype("<u4"))
            ids = np.concatenate([ids.take(np.flatnonzero(~bits)), ids.take(np.flatnonzero(bits))])
        return cls(len(ids), planes, ones)

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3] >> (i & 7) & 1)

    def _rank(self, level: int, i: int) -> int:
        """Ones before place ``i`` of a plane."""
        start = i // STRIDE * (STRIDE // 8)
        inside = self.planes[level][start : i >> 3]
        rest = int(self.planes[level][i >> 3]) & ((1 << (i & 7)) - 1) if i & 7 else 0
        return int(self.ones[level][i // STRIDE]) + int(np.bitwise_count(inside).sum()) + rest.bit_count()

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ones[level][-1])

    def __getitem__(self, i: int) -> int:
        value = 0
        for level in range(len(self.planes)):
            bit = self._bit(level, i)
            value = value << 1 | bit
            i = self._zeros(level) + self._rank(level, i) if bit else i - self._rank(level, i)
        return value

    def _range(self, value: int, low: int, high: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._rank(level, low), self._rank(level, high)
            one = value >> (len(self.planes) - 1 - level) & 1
            low, high = (self._zeros(level) + a, self._zeros(level) + b) if one else (low - a, high - b)
        return low, high

    def count(self, value: int, low: int = 0, high: int | None = None) -> int:
        """How often ``value`` stands in [low, high)."""
        if value < 0 or value >> len(self.planes):
            return 0
        a, b = self._range(value, low, self.size if high is None else high)
        return b - a

    def locate(self, value: int, n: int) -> int | None:
        """The place of the ``n``-th occurrence of ``value``, counted from 0."""
        if not 0 <= n < self.count(value):
            return None
        at = self._range(value, 0, self.size)[0] + n
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - self._zeros(level) if one else at)
        return at

    def _select(self, level: int, one: int, n: int) -> int:
        """The place of the ``n``-th one or zero of a plane."""
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            before = self._rank(level, middle)
            low, high = (middle, high) if (before if one else middle - before) <= n else (low, middle)
        return low

    def unpack(self) -> np.ndarray:
        """All ids in their order, from the lowest plane up."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            zeros, ones = np.flatnonzero(~bits), np.flatnonzero(bits)
            above = np.empty_like(ids)
            above[zeros], above[ones] = ids[: len(zeros)], ids[len(zeros) :] | (1 << digit)
            ids = above
        return ids


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 1) -> None:
    """Encodes each whole text, puts ``end_id`` after it, and writes the ids in ascending order of doc_id.

    NULL texts count as empty; rows without a doc_id come first; rows with the same doc_id stand next to each other.
    ``path`` must not exist yet.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def shards(batches):
        codec, part, shard = word_end_codec(sent.value), TaskContext.get().partitionId(), 0
        ids, doc_ids, lengths, total = [], [], [], 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids += [codec.encode(text.as_py() or ""), end]
                doc_ids.append(doc_id.as_py())
                lengths.append(len(ids[-2]) + 1)
                total += lengths[-1]
                if total >= SHARD_TOKENS:
                    yield _shard(part, shard, ids, doc_ids, lengths, codec.digits)
                    ids, doc_ids, lengths, total, shard = [], [], [], 0, shard + 1
        if doc_ids:
            yield _shard(part, shard, ids, doc_ids, lengths, codec.digits)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_key", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "_key").sortWithinPartitions("doc_id", "_key").select("doc_id", "text")
    rows.mapInArrow(shards, SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _shard(part: int, shard: int, ids: list, doc_ids: list, lengths: list, digits: int) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(ids), digits)
    values = [part, shard, matrix.size, pa.array(doc_ids, pa.int64()), np.array(lengths, "<u4").tobytes(), [p.tobytes() for p in matrix.planes], [o.tobytes() for o in matrix.ones]]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("doc_id", pa.int64())])) as out:  # keeps NULL ids
        out.write_batch(pa.record_batch([values[3]], names=["doc_id"]))
    values[3] = sink.getvalue().to_pybytes()
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=["part", "shard", "n_tokens", "doc_ids", "lengths", "planes", "ones"])


def open_shard(row: dict) -> tuple[pa.Array, np.ndarray, WaveletMatrix]:
    """(doc ids, numbers of tokens, ids) of one file's row."""
    matrix = WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]], [np.frombuffer(o, "<u4") for o in row["ones"]])
    return pa.ipc.open_stream(row["doc_ids"]).read_all()["doc_id"], np.frombuffer(row["lengths"], "<u4").astype(np.int64), matrix


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` covers the document's ids as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths, matrix = open_shard(row)
                ends = np.cumsum(lengths)
                data = memoryview(matrix.unpack().astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([doc_ids.combine_chunks(), pa.array(ends - lengths + row["start"]), pa.array(lengths), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(measured(starts, "file-starts"), ["part", "shard"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")

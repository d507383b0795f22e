"""Keyed tables where the latest version of each key wins.

A store holds one row per key, in partitions by a column or by ranges of ids.
Merging a batch rewrites only the partitions that it touches, so files and
reads grow with the table and not with the number of batches. Because "latest
wins" is commutative and idempotent, rows may arrive in any order and a batch
may be merged again without changing the result.

Spark replaces a partition by deleting the old files and moving the new ones
in, so a stop at that point would lose rows. Hence a store keeps two copies of
each partition and writes one after the other: one of them is always whole.
Readers take the latest row of each key from both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvewise.operators.joins import join_small_side

COPY, ID_RANGE = "copy", "id_range"
# Ids in one range: a file of some tens of megabytes.
RANGE_IDS = 1_000_000


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (rows that tie are equal)."""
    others = [c for c in df.columns if c not in key and c != order]
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(order, *others)).alias("_w"))
        .select(*key, *[F.col(f"_w.{c}").alias(c) for c in [order, *others]])
        .select(*df.columns)
    )


class LatestWinsStore:
    """A keyed table with one row per key, partitioned by a key column or by ranges of its first, a number."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: str, schema: T.StructType, partition_by: str | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/table"
        self.key = tuple(key)
        self.order = order
        self.schema = schema
        self.part = partition_by or ID_RANGE

    def _with_part(self, df: DataFrame) -> DataFrame:
        rows = df.select(*[f.name for f in self.schema.fields])
        return rows if self.part != ID_RANGE else rows.withColumn(ID_RANGE, F.floor(F.col(self.key[0]) / RANGE_IDS))

    def _stored(self, parts: DataFrame | None = None) -> DataFrame:
        """The rows of both copies, of all partitions or of those in ``parts``; none before the first merge."""
        last = self.schema[self.part] if self.part != ID_RANGE else T.StructField(ID_RANGE, T.LongType())
        schema = T.StructType([*[f for f in self.schema.fields if f.name != self.part], T.StructField(COPY, T.IntegerType()), last])
        try:
            rows = self.spark.read.schema(schema).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)
        return rows if parts is None else join_small_side(rows, parts, [self.part], "left_semi", salt_by=self.key)

    def _write(self, rows: DataFrame, copy: int) -> None:
        """Replace the partitions that ``rows`` belong to in one of the copies, with one file for each."""
        (
            rows.withColumn(COPY, F.lit(copy))
            .repartition(self.part)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(COPY, self.part)
            .parquet(self.path)
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of rows. A merge that was stopped must be run again before the next one."""
        new = self._with_part(batch).persist()
        try:
            parts = new.select(self.part).distinct()
            both = self._stored(parts).drop(COPY).unionByName(new)
            self._write(latest_per_key(both, self.key, self.order), 1)
            self._write(self._stored(parts).where(F.col(COPY) == 1), 2)
        finally:
            new.unpersist()

    def current(self, groups: DataFrame | None = None) -> DataFrame:
        """The table as of the last merged batch, optionally only the partitions whose column values ``groups`` holds."""
        parts = None if groups is None else groups.select(self.part).distinct()
        return latest_per_key(self._stored(parts).select(*[f.name for f in self.schema.fields]), self.key, self.order)

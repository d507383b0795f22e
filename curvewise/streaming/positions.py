"""Streaming upkeep of the current version of every position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curvewise import schemas
from curvewise.streaming.files import parquet_stream
from curvewise.streaming.store import LatestWinsStore

POSITION_KEY = ("position_id",)


def position_store(spark: SparkSession, root: str) -> LatestWinsStore:
    """Current positions: the latest ``updated_at`` of each ``position_id`` wins."""
    return LatestWinsStore(spark, f"{root}/positions", POSITION_KEY, "updated_at", schemas.POSITIONS)


def position_stream(spark: SparkSession, folder: str, file_glob: str = "positions.parquet") -> DataFrame:
    """The position extract as a stream of Parquet files, schema checked."""
    return parquet_stream(spark, folder, file_glob, schemas.POSITIONS, "positions")


class PositionUpkeep:
    """foreachBatch handler: merge each batch of versions into the position store."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = position_store(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch)

    def current(self) -> DataFrame:
        return self.store.current()

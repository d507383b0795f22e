"""Streaming upkeep of quotes, clean histories and base curves.

The quote feed streams in micro-batches. Each batch is merged into a
latest-wins quote store; then only the curves the batch touched are
recomputed from the store (curves never affect one another) and their
partitions of the clean-history and base-curve tables are replaced with a
dynamic-partition overwrite. A late line or a correction therefore updates
every clean date of its curve it affects, however old, and no line is dropped
for lateness. Progress lives in the stream checkpoint; every write is keyed
by batch or by curve, so a replayed batch leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curvewise import schemas
from curvewise.functions.parsing import is_junk
from curvewise.grid import TENORS
from curvewise.operators import curves
from curvewise.sources.quotes import load_quotes
from curvewise.streaming.files import parquet_stream
from curvewise.streaming.store import LatestWinsStore, latest_per_key

QUOTE_LINES = schemas.schema_from_spec("curve_id string, obs_date date, tenor string, raw_value string, loaded_at timestamp")
QUOTE_KEY = ("curve_id", "obs_date", "tenor")


def quote_store(spark: SparkSession, root: str) -> LatestWinsStore:
    """The latest raw line of every grid quote, kept per curve."""
    return LatestWinsStore(spark, f"{root}/quotes", QUOTE_KEY, "loaded_at", QUOTE_LINES, partition_by="curve_id")


def quote_stream(spark: SparkSession, folder: str, file_glob: str = "rate_quotes.parquet") -> DataFrame:
    """The quote feed as a stream of Parquet files, schema checked against the declared one."""
    return parquet_stream(spark, folder, file_glob, schemas.RATE_QUOTES, "rate_quotes")


def typed_quotes(store: LatestWinsStore, groups: DataFrame | None = None) -> DataFrame:
    """The stored quotes, parsed; junk text that is still the winner fails here."""
    lines = store.current(groups).withColumn("source_file", F.lit(None).cast("string"))
    return load_quotes(lines)


def parseable_winners(lines: DataFrame) -> DataFrame:
    """The latest line of each quote; a junk value among them fails the job that writes them."""
    winners = latest_per_key(lines.select(*[f.name for f in QUOTE_LINES.fields]), QUOTE_KEY, "loaded_at")
    failure = F.raise_error(F.concat(F.lit("unparseable quote value: '"), F.col("raw_value"), F.lit("'"))).cast("string")
    return winners.withColumn("raw_value", F.when(is_junk(F.col("raw_value")), failure).otherwise(F.col("raw_value")))


def _grid_lines(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("tenor").isin(*TENORS)).select(*[f.name for f in QUOTE_LINES.fields])


def _replace_curves(df: DataFrame, affected: DataFrame, path: str, date_col: str) -> None:
    """Overwrite the partitions of the affected curves, leaving a marker row for a curve left empty."""
    empty = affected.join(df.select("curve_id").distinct(), "curve_id", "left_anti")
    markers = empty.select("curve_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name != "curve_id"])
    (
        df.unionByName(markers)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("curve_id")
        .parquet(path)
    )


def read_curve_table(spark: SparkSession, path: str, schema, date_col: str) -> DataFrame:
    """A curve-partitioned table kept by the stream, without the marker rows of empty curves."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.where(F.col(date_col).isNotNull()).select(*[f.name for f in schema.fields])


class CurveUpkeep:
    """foreachBatch handler: merge quotes, then rebuild the touched curves' tables."""

    def __init__(self, spark: SparkSession, root: str, clean: bool = True, latest: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = quote_store(spark, root)
        self.clean = clean
        self.latest = latest

    @property
    def clean_path(self) -> str:
        return f"{self.root}/clean_history"

    @property
    def latest_path(self) -> str:
        return f"{self.root}/base_curves"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        kept = [lines := _grid_lines(batch).persist()]
        try:
            self.store.merge(parseable_winners(lines))
            if self.clean or self.latest:
                kept.append(affected := lines.select("curve_id").distinct().persist())
                quotes = typed_quotes(self.store, affected)
                kept.append(clean := curves.clean_wide(curves.align_tenors(quotes)).persist())
                if self.clean:
                    _replace_curves(curves.clean_long(clean), affected, self.clean_path, "obs_date")
                if self.latest:
                    _replace_curves(curves.base_curve_long(curves.latest_wide(clean)), affected, self.latest_path, "as_of")
        finally:
            for df in reversed(kept):
                df.unpersist()

    def clean_history(self) -> DataFrame:
        return read_curve_table(self.spark, self.clean_path, schemas.CLEAN_HISTORY, "obs_date")

    def base_curves(self) -> DataFrame:
        return read_curve_table(self.spark, self.latest_path, schemas.BASE_CURVES, "as_of")


def start(source: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of ``source`` with progress kept in ``checkpoint``."""
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Streaming and incremental jobs over a folder of input tables.

Each job runs its stream until every file present has been read
(``availableNow``), with progress in a checkpoint under a new run folder,
and returns the table the stream keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curvewise.session import new_run_folder
from curvewise.sources.tables import InputTables
from curvewise.streaming import positions as position_streams
from curvewise.streaming import quotes as quote_streams
from curvewise.streaming.loads import LoadMerger


def _run_quotes(spark: SparkSession, data_dir: str, job: str, clean: bool, latest: bool) -> quote_streams.CurveUpkeep:
    root = new_run_folder(spark, job)
    handler = quote_streams.CurveUpkeep(spark, root, clean=clean, latest=latest)
    query = quote_streams.start(quote_streams.quote_stream(spark, data_dir), handler, f"{root}/checkpoint")
    query.awaitTermination()
    return handler


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote table kept by the quote stream (latest load of each quote)."""
    handler = _run_quotes(spark, data_dir, "stream_quote_ingest", clean=False, latest=False)
    return quote_streams.typed_quotes(handler.store)


def stream_clean_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history kept by the quote stream."""
    return _run_quotes(spark, data_dir, "stream_clean_curves", clean=True, latest=False).clean_history()


def stream_latest_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base curves kept by the quote stream."""
    return _run_quotes(spark, data_dir, "stream_latest_curve", clean=False, latest=True).base_curves()


def stream_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current positions kept by the position stream."""
    root = new_run_folder(spark, "stream_current_positions")
    handler = position_streams.PositionUpkeep(spark, root)
    query = quote_streams.start(position_streams.position_stream(spark, data_dir), handler, f"{root}/checkpoint")
    query.awaitTermination()
    return handler.current()


def upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote loads merged by load date into a keyed quote table; returns the stored table."""
    merger = LoadMerger(spark, new_run_folder(spark, "upsert_quotes"))
    merger.merge(InputTables(spark, data_dir).rate_quotes())
    return merger.quotes()

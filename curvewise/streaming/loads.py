"""Merging quote loads into a keyed quote table, in any order of arrival, with resumable progress.

The feed is split into batches by the UTC calendar date of ``loaded_at``. Under
"latest load wins" the order of merges makes no difference to the table, so a
date may arrive late, and more lines may arrive for a date already merged. A
progress table records every merged date with a fingerprint of its lines; a
batch is pending while its date and fingerprint are not recorded. One Spark job
merges a run of pending dates, and each of them is recorded on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise.functions import utc_date
from curvewise.grid import TENORS
from curvewise.sources.quotes import load_quotes
from curvewise.streaming.quotes import QUOTE_LINES, parseable_winners, quote_store

PROGRESS_SCHEMA = "run long, load_date date, lines long, fingerprint long, merged_at timestamp"


class LoadMerger:
    """Merge load-date batches of raw quote lines into a stored quote table."""

    def __init__(self, spark: SparkSession, root: str, dates_per_merge: int = 3653):
        if dates_per_merge < 1:
            raise ValueError("dates_per_merge must be positive")
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = quote_store(spark, root)
        self.dates_per_merge = dates_per_merge

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    def progress(self) -> DataFrame:
        """Every merged batch; empty before the first merge."""
        try:
            return self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)

    def pending(self, lines: DataFrame) -> DataFrame:
        """(load_date, lines, fingerprint) of the batches not merged yet."""
        content = F.xxhash64(*[f.name for f in QUOTE_LINES.fields])
        batches = lines.distinct().groupBy("load_date").agg(F.count("*").alias("lines"), F.bit_xor(content).alias("fingerprint"))
        return batches.join(self.progress(), ["load_date", "lines", "fingerprint"], "left_anti")

    def merge(self, raw: DataFrame, stop_after: int | None = None) -> int:
        """Merge every pending batch, oldest date first; return the number of Spark merges run.

        Junk text fails the merge before the table or the progress changes, unless a later line of the same run
        replaces it. ``stop_after`` ends the run after that many merges (a planned stop); calling ``merge`` again
        resumes with the batches that are left.
        """
        lines = raw.where(F.col("tenor").isin(*TENORS)).select(*[f.name for f in QUOTE_LINES.fields])
        lines = lines.withColumn("load_date", utc_date(F.col("loaded_at")))
        # One row for each calendar date at most.
        batches = self.pending(lines).orderBy("load_date").collect()
        run = self.progress().agg(F.coalesce(F.max("run"), F.lit(-1))).first()[0]
        merges = 0
        for low in range(0, len(batches), self.dates_per_merge):
            if stop_after is not None and merges >= stop_after:
                break
            run += 1
            some = batches[low : low + self.dates_per_merge]
            dates = self.spark.createDataFrame([(b["load_date"],) for b in some], "load_date date")
            self.store.merge(parseable_winners(lines.join(F.broadcast(dates), "load_date", "left_semi")))
            now = dt.datetime.now(dt.timezone.utc)
            done = [(run, b["load_date"], b["lines"], b["fingerprint"], now) for b in some]
            self.spark.createDataFrame(done, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.progress_path)
            merges += 1
        return merges

    def quotes(self) -> DataFrame:
        """The stored quote table, parsed as typed quotes."""
        lines = self.store.current().withColumn("source_file", F.lit(None).cast("string"))
        return load_quotes(lines)

"""Data-quality and chart-marking reports over quotes, curves and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.functions import parse_quote_value, utc_date
from curvewise.operators.joins import join_small_side


def series_profile(quotes: DataFrame) -> DataFrame:
    """Rows and missing values of each (curve, grid tenor) series of typed quotes."""
    return quotes.groupBy("curve_id", "tenor").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("yield_pct").isNull()).alias("n_missing")
    )


def panel_profile(quotes: DataFrame, panel: DataFrame, clean: DataFrame) -> DataFrame:
    """Per curve: dates and range of the aligned panel and of the clean history, and tenors quoted."""
    tenors = quotes.groupBy("curve_id").agg(F.count_distinct("tenor").cast("int").alias("n_tenors"))
    raw = panel.groupBy("curve_id").agg(
        F.count(F.lit(1)).alias("raw_dates"), F.min("obs_date").alias("raw_first"), F.max("obs_date").alias("raw_last")
    )
    kept = clean.groupBy("curve_id").agg(
        F.count(F.lit(1)).alias("clean_dates"), F.min("obs_date").alias("clean_first"), F.max("obs_date").alias("clean_last")
    )
    return tenors.join(raw, "curve_id", "left").join(kept, "curve_id", "left").select(
        "curve_id",
        F.coalesce(F.col("raw_dates"), F.lit(0)).alias("raw_dates"),
        "raw_first",
        "raw_last",
        F.coalesce(F.col("clean_dates"), F.lit(0)).alias("clean_dates"),
        "clean_first",
        "clean_last",
        "n_tenors",
    )


def cleaning_audit(flags: DataFrame) -> DataFrame:
    """Per curve: aligned dates, dropped as sparse, dropped after the fill, kept."""
    return flags.groupBy("curve_id").agg(
        F.count(F.lit(1)).alias("aligned_dates"),
        F.count_if(F.col("stage") == "sparse").alias("dropped_sparse"),
        F.count_if(F.col("stage") == "incomplete").alias("dropped_after_fill"),
        F.count_if(F.col("stage") == "kept").alias("kept"),
    )


# Lines of the feed that one task compares.
LINES_PER_TASK = 250_000


def quote_quality_report(raw: DataFrame) -> DataFrame:
    """Repeats, corrections, missing values and load lag per raw series, off-grid included.

    The feed is shuffled once, by (curve, tenor, date); equal lines are counted there, then dates, then series.
    A date is ``corrected`` when its lines carry two or more distinct parsed values, NULL counting as a value.
    """
    date = ["curve_id", "tenor", "obs_date"]
    # By number, since adaptive execution would join small shuffle partitions and so leave a task with many more lines.
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // LINES_PER_TASK))
    lines = raw.repartition(tasks, *date).groupBy(*date, "loaded_at", "raw_value", "source_file").agg(F.count(F.lit(1)).alias("n"))
    per_date = lines.withColumn("v", parse_quote_value(F.col("raw_value"))).groupBy(*date).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        ((F.min("v") < F.max("v")) | F.count("v").between(1, F.count(F.lit(1)) - 1)).alias("corrected"),
        F.max_by(F.col("v").isNull(), "loaded_at").alias("latest_missing"),
        F.max(F.datediff(utc_date(F.col("loaded_at")), F.col("obs_date"))).alias("lag"),
    )
    return per_date.groupBy("curve_id", "tenor").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if("corrected").alias("n_corrected_dates"),
        F.count_if("latest_missing").alias("n_missing"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def clean_ranges(clean: DataFrame) -> DataFrame:
    """First and last clean date per curve."""
    return clean.groupBy("curve_id").agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))


def events_in_range(clean: DataFrame, events: DataFrame) -> DataFrame:
    """Market events dated within each curve's clean history, both ends included.

    Each curve's range expands to the calendar months it spans (a few hundred at most) and meets the events of
    those months in an equi-join, before the exact range filter.
    """
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
    spans = clean_ranges(clean).select("*", F.explode(months).alias("_month"))
    marks = events.select("event_id", "label", "event_date", F.trunc("event_date", "month").alias("_month"))
    inside = (F.col("event_date") >= F.col("first")) & (F.col("event_date") <= F.col("last"))
    return spans.join(marks, "_month").where(inside).select("curve_id", "event_id", "label", "event_date")


def event_day_moves(in_range: DataFrame, changes_long: DataFrame) -> DataFrame:
    """Daily change of each tenor of a curve on the dates of its in-range events."""
    keyed = in_range.select("curve_id", "event_id", F.col("event_date").alias("obs_date"))
    return changes_long.join(keyed, ["curve_id", "obs_date"]).select(
        "curve_id", "event_id", "obs_date", "tenor", "change_pct"
    )


def orphan_references(current: DataFrame, books: DataFrame, curves: DataFrame) -> DataFrame:
    """Current positions whose book is NULL or unknown, or whose curve is unknown."""
    book_keys = books.select("book_id").distinct().withColumn("_book", F.lit(True))
    curve_keys = curves.select("curve_id").distinct().withColumn("_curve", F.lit(True))
    slim = current.select("position_id", "book_id", "curve_id")
    with_book = join_small_side(slim, book_keys, ["book_id"], "left", salt_by=["position_id"])
    with_both = join_small_side(with_book, curve_keys, ["curve_id"], "left", salt_by=["position_id"])
    flagged = with_both.select(
        "position_id", "book_id", "curve_id",
        F.coalesce(F.col("_book"), F.lit(False)).alias("book_ok"),
        F.coalesce(F.col("_curve"), F.lit(False)).alias("curve_ok"),
    )
    return flagged.where(~F.col("book_ok") | ~F.col("curve_ok"))

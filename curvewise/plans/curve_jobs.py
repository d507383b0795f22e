"""Jobs over the quote feed and the clean curve histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise import schemas
from curvewise.operators import curves, quote_checks, reports, restatements, term_structure
from curvewise.plans.stages import DeskStages
from curvewise.session import new_run_folder
from curvewise.sources import quotes as quote_source
from curvewise.sources.tables import InputTables, read_csv, write_and_reload, write_csv

DEFAULT_AS_OF = dt.date(2020, 6, 30)


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote table: schema-checked feed, latest load per quote, parsed; written."""
    raw = InputTables(spark, data_dir).rate_quotes()
    out = new_run_folder(spark, "load_quotes")
    return write_and_reload(quote_source.load_quotes(raw), f"{out}/quotes", schemas.QUOTES, "quotes")


def parse_quote_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its yield parsed; junk text fails the job."""
    return quote_source.parse_quote_values(InputTables(spark, data_dir).rate_quotes())


def align_tenors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide aligned panel: one row per curve and date, one column per grid tenor."""
    return DeskStages.from_folder(spark, data_dir).panel


def drop_sparse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned dates with at least seven quoted tenors."""
    return curves.drop_sparse_dates(DeskStages.from_folder(spark, data_dir).panel)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense dates with gaps of up to three rows filled from the last value."""
    return curves.forward_fill(curves.drop_sparse_dates(DeskStages.from_folder(spark, data_dir).panel))


def drop_incomplete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned dates with all nine tenors quoted, without any filling."""
    return curves.drop_incomplete_dates(DeskStages.from_folder(spark, data_dir).panel)


def clean_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history in long form, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "clean_curves")
    return write_and_reload(stages.clean_long, f"{out}/clean_history", schemas.CLEAN_HISTORY, "clean_history")


def wide_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history wide, exported as CSV with a header and read back."""
    stages = DeskStages.from_folder(spark, data_dir)
    path = f"{new_run_folder(spark, 'wide_clean_history')}/clean_history_wide"
    write_csv(stages.clean, path)
    return read_csv(spark, path, schemas.WIDE_CURVE)


def latest_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curve's base curve (its last clean date), long, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "latest_curve")
    return write_and_reload(curves.base_curve_long(stages.base), f"{out}/base_curves", schemas.BASE_CURVES, "base_curves")


def curve_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each curve's clean curve as it stood on ``as_of``."""
    stages = DeskStages.from_folder(spark, data_dir)
    return curves.base_curve_long(curves.curve_as_of_wide(stages.clean, as_of))


def tenor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history of the 2Y, 5Y, 10Y and 30Y tenors."""
    return curves.tenor_history(DeskStages.from_folder(spark, data_dir).clean_long)


def history_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last three clean dates of each curve, wide."""
    return curves.history_head_tail(DeskStages.from_folder(spark, data_dir).clean)


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes in long form, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "daily_changes")
    return write_and_reload(stages.changes_long, f"{out}/daily_changes", schemas.DAILY_CHANGES, "daily_changes")


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing values per curve and grid tenor, before alignment."""
    return reports.series_profile(DeskStages.from_folder(spark, data_dir).quotes)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date counts and ranges of the raw panel and of the clean history per curve."""
    stages = DeskStages.from_folder(spark, data_dir)
    return reports.panel_profile(stages.quotes, stages.panel, stages.clean)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates dropped as sparse, dropped after the fill, and kept per curve."""
    return reports.cleaning_audit(DeskStages.from_folder(spark, data_dir).cleaning_flags)


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, corrections, missing values and load lag per raw series."""
    return reports.quote_quality_report(InputTables(spark, data_dir).rate_quotes())


def events_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market events within each curve's clean history."""
    return DeskStages.from_folder(spark, data_dir).events_in_range


def event_day_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes of each curve on the dates of its in-range market events."""
    stages = DeskStages.from_folder(spark, data_dir)
    return reports.event_day_moves(stages.events_in_range, stages.changes_long)


def curve_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base curve as an ordered array of (years, decimal rate) knots."""
    tables = InputTables(spark, data_dir)
    stages = DeskStages(spark, tables)
    long = curves.base_curve_long(stages.base).join(tables.tenor_grid().select("tenor", "years"), "tenor")
    return long.groupBy("curve_id").agg(
        F.first("as_of").alias("as_of"),
        F.array_sort(F.collect_list(F.struct("years", (F.col("yield_pct") / 100).alias("rate")))).alias("knots"),
    )


def zero_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount factors and zero rates of every curve on every clean date."""
    return term_structure.zero_curves(DeskStages.from_folder(spark, data_dir).clean)


def curve_shape_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, slope, curvature and misfit of a smooth curve fitted to every clean date."""
    return term_structure.curve_shape_fit(DeskStages.from_folder(spark, data_dir).clean)


def quote_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that jump away from the rest of their curve and back the next time."""
    return quote_checks.quote_outliers(DeskStages.from_folder(spark, data_dir).panel)


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end curves as known when the month closed, beside what later loads made of them."""
    s = DeskStages.from_folder(spark, data_dir)
    return restatements.month_end_restatements(s.raw_quotes, s.clean)

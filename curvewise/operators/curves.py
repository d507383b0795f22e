"""Curve histories: alignment, cleaning, base curves and daily changes.

Histories are kept wide (one row per curve and date, one column per grid
tenor), so every window over a curve's dates sorts once for all nine tenors.
Each window is partitioned by ``curve_id`` only; a curve's clean history is
bounded by the business-day calendar (about 7,000 dates for 27 years), so one
curve always fits in a task however many quote lines were delivered for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvewise.functions.parsing import reject_junk
from curvewise.sources.quotes import parsed_lines
from curvewise.grid import FILL_LIMIT_ROWS, MIN_QUOTED_TENORS, TENORS, WIDE_COLS, wide_col

CURVE_DATE = ("curve_id", "obs_date")


def _by_curve(order: str = "obs_date"):
    return Window.partitionBy("curve_id").orderBy(order)


def _quoted_count(cols: Sequence[str] = WIDE_COLS) -> Column:
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def _all_quoted(cols: Sequence[str] = WIDE_COLS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def align_tenors(quotes: DataFrame, tenors: Sequence[str] = TENORS) -> DataFrame:
    """Wide panel from typed quotes: one row per (curve_id, obs_date) with any grid row.

    A tenor with no row, or a NULL value, on a date is NULL in the panel.
    """
    return quotes.groupBy(*CURVE_DATE).agg(
        *[F.max(F.when(F.col("tenor") == t, F.col("yield_pct"))).alias(wide_col(t)) for t in tenors]
    )


def align_raw_quotes(raw: DataFrame, tenors: Sequence[str] = TENORS) -> DataFrame:
    """The same wide panel straight from raw lines, in a single aggregation.

    Per (curve_id, obs_date) and tenor it keeps the value of the latest line
    (``max_by`` on ``loaded_at``, NULL orderings of other tenors skipped), and
    fails on junk only in a winning line. It equals
    ``align_tenors(load_quotes(raw))`` with one shuffle instead of two.
    """
    def latest(t: str, part: str) -> Column:
        return F.max_by(F.when(F.col("tenor") == t, F.col(part)), F.when(F.col("tenor") == t, F.col("loaded_at")))

    latest_parts = parsed_lines(raw, tenors).groupBy(*CURVE_DATE).agg(
        *[latest(t, "_value").alias(wide_col(t)) for t in tenors],
        *[latest(t, "_junk").alias("_junk_" + wide_col(t)) for t in tenors],
    )
    return latest_parts.select(
        *CURVE_DATE,
        *[reject_junk(F.col(wide_col(t)), F.col("_junk_" + wide_col(t))).alias(wide_col(t)) for t in tenors],
    )


def drop_sparse_dates(panel: DataFrame, min_quoted: int = MIN_QUOTED_TENORS) -> DataFrame:
    """Keep dates with at least ``min_quoted`` non-null tenors, unchanged."""
    return panel.where(_quoted_count() >= min_quoted)


def forward_fill(panel: DataFrame, limit: int = FILL_LIMIT_ROWS) -> DataFrame:
    """Fill a NULL from the nearest of the previous ``limit`` rows that had a value.

    Rows, not days, are counted. Values filled here are not used to fill
    later rows, so a gap longer than ``limit`` keeps its tail NULL, and a gap
    at the start of a curve stays NULL.
    """
    w = _by_curve().rowsBetween(-limit, 0)
    return panel.select(*CURVE_DATE, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in WIDE_COLS])


def drop_incomplete_dates(panel: DataFrame) -> DataFrame:
    """Keep dates on which every grid tenor has a value, unchanged."""
    return panel.where(_all_quoted())


def clean_wide(panel: DataFrame) -> DataFrame:
    """Sparse dates out, short gaps filled, dates still incomplete out.

    Sparse dates go before the fill, so they neither supply values nor count
    toward the fill limit.
    """
    return drop_incomplete_dates(forward_fill(drop_sparse_dates(panel)))


def to_long(wide: DataFrame, keys: Sequence[str], value: str, cols: Sequence[str] = WIDE_COLS,
            tenors: Sequence[str] = TENORS) -> DataFrame:
    """Unpivot wide tenor columns into ``(keys..., tenor, value)`` rows."""
    cells = F.array(*[F.struct(F.lit(t).alias("tenor"), F.col(c).alias(value)) for t, c in zip(tenors, cols)])
    return wide.select(*keys, F.inline(cells))


def clean_long(clean: DataFrame) -> DataFrame:
    """Clean history in long form: (curve_id, obs_date, tenor, yield_pct)."""
    return to_long(clean, CURVE_DATE, "yield_pct")


def long_to_wide(history: DataFrame, value: str = "yield_pct", keys: Sequence[str] = CURVE_DATE) -> DataFrame:
    """Pivot long tenor rows back to one column per grid tenor."""
    return history.groupBy(*keys).agg(
        *[F.max(F.when(F.col("tenor") == t, F.col(value))).alias(wide_col(t)) for t in TENORS]
    )


def latest_wide(clean: DataFrame) -> DataFrame:
    """Each curve's last clean date as one wide row ``(curve_id, as_of, y_...)``.

    A single hash aggregate per curve (``max_by`` on the date) with partial
    aggregation; no window and no sort of the history.
    """
    return clean.groupBy("curve_id").agg(
        F.max("obs_date").alias("as_of"), *[F.max_by(c, "obs_date").alias(c) for c in WIDE_COLS]
    )


def curve_as_of_wide(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Each curve's clean curve on its latest clean date on or before ``as_of``."""
    return latest_wide(clean.where(F.col("obs_date") <= F.lit(as_of)))


def base_curve_long(base: DataFrame) -> DataFrame:
    """Long base curve rows (curve_id, tenor, as_of, yield_pct) from wide ones."""
    return to_long(base, ("curve_id", "as_of"), "yield_pct").select("curve_id", "tenor", "as_of", "yield_pct")


def tenor_history(history: DataFrame, tenors: Sequence[str] = ("2Y", "5Y", "10Y", "30Y")) -> DataFrame:
    """Clean long rows of the benchmark tenors only."""
    return history.where(F.col("tenor").isin(*tenors))


def history_head_tail(clean: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` and last ``n`` clean dates per curve, tagged by side.

    A date among both appears once per side.
    """
    w = _by_curve()
    ranked = clean.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy("curve_id"))
    )
    sides = F.array_compact(
        F.array(
            F.when(F.col("_rn") <= n, F.lit("head")),
            F.when(F.col("_rn") > F.col("_cnt") - n, F.lit("tail")),
        )
    )
    return ranked.select(*CURVE_DATE, *WIDE_COLS, F.explode(sides).alias("side"))


def daily_changes_wide(clean: DataFrame) -> DataFrame:
    """Change of every tenor from the curve's previous clean date, in points.

    Weekends and dropped dates are not scaled. The first clean date of a curve
    has no previous date and so no row.
    """
    w = _by_curve()
    return (
        clean.select(
            *CURVE_DATE,
            F.lag("obs_date").over(w).alias("_prev"),
            *[(F.col(c) - F.lag(c).over(w)).alias(c) for c in WIDE_COLS],
        )
        .where(F.col("_prev").isNotNull())
        .drop("_prev")
    )


def daily_changes_long(changes: DataFrame) -> DataFrame:
    """Daily changes in long form: (curve_id, obs_date, tenor, change_pct)."""
    return to_long(changes, CURVE_DATE, "change_pct")


def month_end_dates(clean: DataFrame) -> DataFrame:
    """Each curve's last clean date in every calendar month, with its curve."""
    return (
        clean.groupBy("curve_id", F.trunc("obs_date", "month").alias("_month"))
        .agg(F.max("obs_date").alias("obs_date"), *[F.max_by(c, "obs_date").alias(c) for c in WIDE_COLS])
        .drop("_month")
    )


def cleaning_flags(panel: DataFrame) -> DataFrame:
    """Per aligned date: was it sparse, and did it survive the fill.

    ``stage`` is 'sparse', 'incomplete' (kept as dense but still missing a
    tenor after the fill) or 'kept'.
    """
    dense = drop_sparse_dates(panel)
    filled = forward_fill(dense)
    kept = filled.select(*CURVE_DATE, F.when(_all_quoted(), "kept").otherwise("incomplete").alias("stage"))
    sparse = panel.where(_quoted_count() < MIN_QUOTED_TENORS).select(*CURVE_DATE, F.lit("sparse").alias("stage"))
    return kept.unionByName(sparse)

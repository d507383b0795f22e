"""Finds quotes that disagree with the rest of their curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.grid import TENORS, WIDE_COLS

# Turns a median of absolute values into a standard deviation, if they are normal.
MEDIAN_TO_DEVIATION = 1.4826
# Series that hardly move on their own have no scale to judge by.
LEAST_OWN_MOVE = 1e-9


def _neighbour(function: str, column: str) -> Column:
    """The value before (``lag``) or after (``lead``) in the series, whatever the gap."""
    return F.expr(f"{function}({column}) ignore nulls over (partition by curve_id order by obs_date)")


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(F.array_compact(values)), F.size(F.array_compact(values))
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def quote_outliers(panel: DataFrame, limit: float = 5.0) -> DataFrame:
    """(curve_id, obs_date, tenor, yield_pct, excess_pct, score): quotes that jump away from their curve and back.

    ``panel`` is wide and not filled. A quote's own move is its change from the series' last quote, less the median
    change of the curve's tenors on that date. An outlier's own move and that of the next quote in the series go opposite
    ways; ``excess_pct`` is the smaller of the two, and ``score`` sets it against the usual size of the series' own moves.
    """
    moves = panel.select("curve_id", "obs_date", *WIDE_COLS, *[(F.col(c) - _neighbour("lag", c)).alias("m_" + c) for c in WIDE_COLS])
    middle = moves.withColumn("_middle", _median(F.array(*["m_" + c for c in WIDE_COLS])))
    own = middle.select("curve_id", "obs_date", *WIDE_COLS, *[(F.col("m_" + c) - F.col("_middle")).alias("o_" + c) for c in WIDE_COLS])
    after = own.select("*", *[_neighbour("lead", "o_" + c).alias("n_" + c) for c in WIDE_COLS])
    usual = own.groupBy("curve_id").agg(*[F.median(F.abs("o_" + c)).alias("u_" + c) for c in WIDE_COLS])
    cells = F.array(*[
        F.struct(F.lit(t).alias("tenor"), F.col(c).alias("yield_pct"), F.col("o_" + c).alias("own"), F.col("n_" + c).alias("next"), F.col("u_" + c).alias("usual"))
        for t, c in zip(TENORS, WIDE_COLS)
    ])
    rows = after.join(usual, "curve_id").select("curve_id", "obs_date", F.inline(cells))
    back = rows.where((F.col("own") * F.col("next") < 0) & (F.col("usual") >= LEAST_OWN_MOVE))
    excess = F.signum("own") * F.least(F.abs("own"), F.abs("next"))
    return back.select(
        "curve_id", "obs_date", "tenor", "yield_pct", excess.alias("excess_pct"),
        (F.abs(excess) / (MEDIAN_TO_DEVIATION * F.col("usual"))).alias("score"),
    ).where(F.col("score") > limit)

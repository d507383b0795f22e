"""What moved a book: its P&L if past moves came again, the last day's P&L by factor, and the change of its DV01.

Positions that share book, curve, maturity and frequency are summed into cells first. A bond's value is linear in its
face amount, so each cell is valued once on each curve instead of each position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvewise.functions import annuity_and_discount, bond_dv01, coupon_periods, interpolate_rate, utc_date
from curvewise.grid import N_FACTORS, TENOR_YEARS, WIDE_COLS
from curvewise.operators.factors import loading_col, scale_col
from curvewise.operators.joins import join_small_side
from curvewise.operators.valuation import check_positions, valid_positions, with_curve
from curvewise.sources.positions import VALUATION_COLUMNS

# Clean dates from an event on over which its move counts.
EVENT_DATES = 10
FACTOR_PARTS = ("level", "slope", "curvature")


def _rates(prefix: str = "") -> Column:
    """The decimal yield at a position's maturity on the joined curve columns."""
    return interpolate_rate(F.col("maturity_years"), [F.col(prefix + c) / 100 for c in WIDE_COLS], TENOR_YEARS)


def _cell_values(priced: DataFrame, curves: DataFrame) -> DataFrame:
    """The cells of the priced book on each of their curve's rows in ``curves``.

    Adds ``value`` on that curve and ``base``, the value in the priced book, both without the notional that swaps
    subtract, and ``n_positions``.
    """
    m = F.col("payments_per_year")
    cell = ("book_id", "curve_id", "maturity_years", "payments_per_year")
    cells = priced.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n_positions"), F.sum(F.col("notional") * F.col("coupon_rate") / m).alias("_c"),
        F.sum("notional").alias("_n"), F.sum("bond_price").alias("base"),
    )
    joined = join_small_side(cells, curves, ["curve_id"], salt_by=cell)
    annuity, discount = annuity_and_discount(_rates(), coupon_periods(F.col("maturity_years"), m), m)
    return joined.withColumn("value", F.col("_c") * annuity + F.col("_n") * discount)


def event_curves(clean: DataFrame, base: DataFrame, events: DataFrame, n_dates: int = EVENT_DATES) -> DataFrame:
    """(curve_id, event_id, label, y_...): today's curves moved as they did around each event.

    The move runs from the last clean date before the event to the ``n_dates``-th one on or after it. Curves without
    either have no row for the event.
    """
    dates = Window.partitionBy("curve_id").orderBy("obs_date")
    moves = clean.select(
        "curve_id", "obs_date", F.lead("obs_date").over(dates).alias("_next"),
        *[(F.lead(c, n_dates).over(dates) - F.col(c)).alias("d_" + c) for c in WIDE_COLS],
    ).where(F.col("d_" + WIDE_COLS[0]).isNotNull())
    # An event belongs to the last date before it: each date answers for the days up to the next one.
    days = moves.withColumn("event_date", F.explode(F.sequence(F.date_add("obs_date", 1), F.col("_next"))))
    found = join_small_side(days, events.select("event_id", "label", "event_date"), ["event_date"], salt_by=["curve_id", "obs_date"])
    return found.join(base, "curve_id").select("curve_id", "event_id", "label", *[(F.col(c) + F.col("d_" + c)).alias(c) for c in WIDE_COLS])


def event_replay_pnl(priced: DataFrame, moved: DataFrame) -> DataFrame:
    """(event_id, label, book_id, n_positions, total_pnl) if the moves in ``moved`` (see :func:`event_curves`) came again."""
    return _cell_values(priced, moved).groupBy("event_id", "label", "book_id").agg(
        F.sum("n_positions").alias("n_positions"), F.sum(F.col("value") - F.col("base")).alias("total_pnl")
    )


def last_day_curves(base: DataFrame, scored: DataFrame) -> DataFrame:
    """(curve_id, obs_date, part, y_...): each modelled curve before its last daily move, after it, and after each factor's part.

    ``scored`` holds the daily changes with their scales, loadings and scores. ``part`` is ``before``, ``total`` or a factor.
    """
    names = [c for c in scored.columns if c not in ("curve_id", "obs_date")]
    last = scored.groupBy("curve_id").agg(F.max("obs_date").alias("obs_date"), F.max_by(F.struct(*names), "obs_date").alias("d"))
    curves = base.join(last, "curve_id")
    before = {c: F.col(c) - F.col(f"d.{c}") for c in WIDE_COLS}
    parts = {"before": before, "total": {c: F.col(c) for c in WIDE_COLS}}
    for pc, part in enumerate(FACTOR_PARTS[:N_FACTORS], 1):
        parts[part] = {c: before[c] + F.col(f"d.score_{pc}") * F.col(f"d.{loading_col(pc, c)}") * F.col(f"d.{scale_col(c)}") for c in WIDE_COLS}
    rows = [F.struct(F.lit(part).alias("part"), *[y.alias(c) for c, y in yields.items()]) for part, yields in parts.items()]
    return curves.select("curve_id", "obs_date", F.inline(F.array(*rows)))


def last_day_factor_pnl(priced: DataFrame, last_day: DataFrame) -> DataFrame:
    """P&L of each book and curve from the curve's last daily move: in total, by factor, and what no factor explains."""
    values = _cell_values(priced, last_day).groupBy("book_id", "curve_id", "obs_date").agg(
        F.sum(F.when(F.col("part") == "before", F.col("n_positions"))).alias("n_positions"),
        *[F.sum(F.when(F.col("part") == part, F.col("value"))).alias("_" + part) for part in ("before", "total", *FACTOR_PARTS)],
    )
    parts = [(F.col("_" + part) - F.col("_before")).alias(f"{part}_pnl") for part in ("total", *FACTOR_PARTS)]
    explained = sum((F.col(f"{part}_pnl") for part in FACTOR_PARTS), F.lit(0.0))
    return values.select("book_id", "curve_id", "obs_date", "n_positions", *parts).withColumn("other_pnl", F.col("total_pnl") - explained)


def position_versions(positions: DataFrame, day: dt.date) -> DataFrame:
    """The version of each position at the end of ``day`` (UTC), under ``then``, and its current one, in one aggregate."""
    version = F.struct("updated_at", *[c for c in VALUATION_COLUMNS if c not in ("position_id", "updated_at")])
    known = utc_date(F.col("updated_at")) <= F.lit(day)
    both = positions.groupBy("position_id").agg(F.max(F.when(known, version)).alias("old"), F.max(version).alias("new"))
    rows = F.array(F.struct(F.lit(True).alias("then"), F.col("old").alias("v")), F.struct(F.lit(False).alias("then"), F.col("new").alias("v")))
    return both.select("position_id", F.inline(rows)).where("v is not null").select("position_id", "then", "v.*")


def dv01_change_explain(positions: DataFrame, old_base: DataFrame, base: DataFrame, day: dt.date) -> DataFrame:
    """How each book's DV01 changed since ``day``: what the curves did to the old positions, and what new positions did.

    ``old_base`` and ``base`` are the curves of that day and of today. A curve without an old one counts 0 there. The
    parts add up: ``dv01_before + market_change + position_change = dv01_after``.
    """
    curves = base.join(old_base.select("curve_id", *[F.col(c).alias("old_" + c) for c in WIDE_COLS]), "curve_id", "left")
    valid = with_curve(valid_positions(check_positions(position_versions(positions, day), base.select("curve_id"))), curves)

    def dv01(prefix: str) -> Column:
        ytm, m = _rates(prefix), F.col("payments_per_year")
        value = bond_dv01(F.col("notional"), F.coalesce("coupon_rate", ytm), ytm, coupon_periods(F.col("maturity_years"), m), m)
        return F.when(F.col(prefix + WIDE_COLS[0]).isNotNull(), value).otherwise(0.0)

    values = valid.select("book_id", "then", F.when(F.col("then"), dv01("old_")).alias("_old"), dv01("").alias("_new"))
    total = lambda then, value: F.coalesce(F.sum(F.when(F.col("then") == then, F.col(value))), F.lit(0.0))
    books = values.groupBy("book_id").agg(total(True, "_old").alias("dv01_before"), total(True, "_new").alias("_moved"), total(False, "_new").alias("dv01_after"))
    return books.select(
        "book_id", "dv01_before", (F.col("_moved") - F.col("dv01_before")).alias("market_change"),
        (F.col("dv01_after") - F.col("_moved")).alias("position_change"), "dv01_after",
    )

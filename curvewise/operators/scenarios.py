"""Scenario repricing, P&L attribution and the reports built on them.

The flagship fan-out is every valid position under every scenario of its
curve. The priced book is joined to the shocked curves (one row per curve,
broadcast behind a count, salted beyond it), so positions never shuffle and
each task expands its own positions 18 ways. Valuation reuses the effective
coupon and frequency stored in the priced book.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.functions import annuity_and_discount, bond_price, coupon_periods, interpolate_rate
from curvewise.grid import N_FACTORS, SHOCK_TYPES, SHORT_SHOCK_LABELS, TENOR_YEARS, WIDE_COLS
from curvewise.operators.joins import broadcast_rows, join_small_side
from curvewise.operators.shocks import shifts_wide, shock_order

PNL_COLUMNS = (
    "curve_id", "pc", "shock_type", "position_id", "book_id", "type", "base_price", "new_price",
    "base_ytm_pct", "new_ytm_pct", "delta_yield_bps", "total_pnl", "duration_pnl", "convexity_pnl", "residual_pnl",
)

# The five scenarios of the attribution report: (pc, shock_type).
KEY_SCENARIOS: tuple[tuple[int, str], ...] = (
    (1, "2-sigma"), (1, "-2-sigma"), (2, "2-sigma"), (2, "-2-sigma"), (3, "2-sigma"),
)


def revalue(maturity_col: str = "maturity_years") -> tuple[Column, Column]:
    """New yield and new value from the joined (shocked) wide curve columns.

    The coupon and frequency of the priced book are held fixed.
    """
    maturity = F.col(maturity_col)
    new_ytm = interpolate_rate(maturity, [F.col(c) / 100 for c in WIDE_COLS], TENOR_YEARS)
    periods = coupon_periods(maturity, F.col("payments_per_year"))
    p = bond_price(F.col("notional"), F.col("coupon_rate"), new_ytm, periods, F.col("payments_per_year"))
    value = F.when(F.col("type") == "swap", p - F.col("notional")).otherwise(p)
    return new_ytm, value


def reprice_positions(priced: DataFrame, shocked: DataFrame) -> DataFrame:
    """Every priced position under every shocked curve of its curve.

    Keeps the priced columns and adds ``pc``, ``shock_type``, ``new_ytm`` and
    ``new_price``.
    """
    book = priced.select(
        "position_id", "book_id", "curve_id", "type", "maturity_years", "coupon_rate", "payments_per_year",
        "notional", "ytm", "price", "modified_duration", "convexity",
    )
    # A position meets one row and is expanded after that, so it is priced once and not for each scenario.
    per_curve = shocked.groupBy("curve_id").agg(F.collect_list(F.struct("pc", "shock_type", *WIDE_COLS)).alias("_scenarios"))
    limit = broadcast_rows(book) // (N_FACTORS * len(SHOCK_TYPES))
    joined = join_small_side(book, per_curve, ["curve_id"], "inner", salt_by=["position_id"], max_broadcast_rows=limit)
    new_ytm, new_value = revalue()
    return joined.select(*book.columns, F.inline("_scenarios")).select(
        *book.columns, "pc", "shock_type", new_ytm.alias("new_ytm"), new_value.alias("new_price")
    )


def attribute_pnl(repriced: DataFrame) -> DataFrame:
    """Total P&L split into duration, convexity and residual parts.

    With ``dy = new_ytm - ytm`` and basis ``B`` (the price of a bond, the
    notional of a swap): duration = -D B dy, convexity = 0.5 X B dy^2 and
    residual = total - duration - convexity.
    """
    dy = F.col("new_ytm") - F.col("ytm")
    basis = F.when(F.col("type") == "swap", F.col("notional")).otherwise(F.col("price"))
    total = F.col("new_price") - F.col("price")
    duration = -F.col("modified_duration") * basis * dy
    convexity = F.lit(0.5) * F.col("convexity") * basis * (dy * dy)
    return repriced.select(
        "*",
        total.alias("total_pnl"),
        duration.alias("duration_pnl"),
        convexity.alias("convexity_pnl"),
    ).withColumn("residual_pnl", F.col("total_pnl") - F.col("duration_pnl") - F.col("convexity_pnl"))


def scenario_pnl(priced: DataFrame, shocked: DataFrame) -> DataFrame:
    """Flagship: every valid position under every scenario of its curve, attributed."""
    attributed = attribute_pnl(reprice_positions(priced, shocked))
    return attributed.select(
        "curve_id", "pc", "shock_type", "position_id", "book_id", "type",
        F.col("price").alias("base_price"),
        "new_price",
        (F.col("ytm") * 100).alias("base_ytm_pct"),
        (F.col("new_ytm") * 100).alias("new_ytm_pct"),
        ((F.col("new_ytm") - F.col("ytm")) * 10000).alias("delta_yield_bps"),
        "total_pnl", "duration_pnl", "convexity_pnl", "residual_pnl",
    )


def scenario_cell_pnl(priced: DataFrame, shocked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scenario P&L summed over positions that share curve, maturity, frequency and the ``by`` columns.

    For reports that only need sums. A price is linear in the face amount, and the yield change is the same for
    all positions of a cell, so positions are summed first and each cell is revalued once per scenario instead of
    each position. ``n_positions`` counts a row's positions; the P&L columns are those of :func:`scenario_pnl`.
    """
    cell = (*by, "curve_id", "maturity_years", "payments_per_year")
    basis = F.when(F.col("type") == "swap", F.col("notional")).otherwise(F.col("price"))
    cells = priced.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.max("ytm").alias("_ytm"),
        F.sum(F.col("notional") * F.col("coupon_rate") / F.col("payments_per_year")).alias("_c"),
        F.sum("notional").alias("_n"),
        F.sum("bond_price").alias("_base"),
        F.sum(F.col("modified_duration") * basis).alias("_d"),
        F.sum(F.col("convexity") * basis).alias("_x"),
    )
    joined = join_small_side(cells, shocked, ["curve_id"], "inner", salt_by=list(cell))
    y = interpolate_rate(F.col("maturity_years"), [F.col(c) / 100 for c in WIDE_COLS], TENOR_YEARS)
    moved = joined.withColumn("_y", y).withColumn("_dy", F.col("_y") - F.col("_ytm"))
    periods = coupon_periods(F.col("maturity_years"), F.col("payments_per_year"))
    a, v = annuity_and_discount(F.col("_y"), periods, F.col("payments_per_year"))
    return moved.select(
        *by, "curve_id", "pc", "shock_type", "n_positions",
        (F.col("_c") * a + F.col("_n") * v - F.col("_base")).alias("total_pnl"),
        (-F.col("_d") * F.col("_dy")).alias("duration_pnl"),
        (F.lit(0.5) * F.col("_x") * F.col("_dy") * F.col("_dy")).alias("convexity_pnl"),
    ).withColumn("residual_pnl", F.col("total_pnl") - F.col("duration_pnl") - F.col("convexity_pnl"))


def _n_positions(pnl: DataFrame) -> Column:
    """Positions behind the rows of a group: one each, or as many as a summed row says."""
    return F.sum("n_positions") if "n_positions" in pnl.columns else F.count(F.lit(1))


def whole_units(x: Column) -> Column:
    """Round half to even to whole units, writing -0 as 0."""
    return F.rint(x) + F.lit(0.0)


def scenario_totals(pnl: DataFrame) -> DataFrame:
    """Per curve and scenario: summed total, duration and convexity P&L, rounded."""
    return pnl.groupBy("curve_id", "pc", "shock_type").agg(
        whole_units(F.sum("total_pnl")).alias("total_pnl"),
        whole_units(F.sum("duration_pnl")).alias("duration_pnl"),
        whole_units(F.sum("convexity_pnl")).alias("convexity_pnl"),
    )


def book_scenario_totals(pnl: DataFrame) -> DataFrame:
    """Per book and factor shock, over the book's positions on every curve (unrounded)."""
    return pnl.groupBy("book_id", "pc", "shock_type").agg(
        _n_positions(pnl).alias("n_positions"),
        F.sum("total_pnl").alias("total_pnl"),
        F.sum("duration_pnl").alias("duration_pnl"),
        F.sum("convexity_pnl").alias("convexity_pnl"),
        F.sum("residual_pnl").alias("residual_pnl"),
    )


def worst_scenario_per_book(book_totals: DataFrame) -> DataFrame:
    """The shock that loses each non-null book the most; ties to the smaller pc, then shock order."""
    worst = (
        book_totals.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.min(F.struct("total_pnl", "pc", shock_order(F.col("shock_type")).alias("o"), "shock_type")).alias("w"))
    )
    return worst.select("book_id", F.col("w.pc").alias("pc"), F.col("w.shock_type").alias("shock_type"),
                        F.col("w.total_pnl").alias("total_pnl"))


def scenario_drilldown(pnl: DataFrame, pc: int = 1, shock_type: str = "2-sigma") -> DataFrame:
    """Per-position rows of one scenario, rounded for reading."""
    return pnl.where((F.col("pc") == pc) & (F.col("shock_type") == shock_type)).select(
        "curve_id",
        "position_id",
        (F.rint(F.col("delta_yield_bps") * 100) / 100 + F.lit(0.0)).alias("delta_yield_bps"),
        whole_units(F.col("total_pnl")).alias("total_pnl"),
        whole_units(F.col("duration_pnl")).alias("duration_pnl"),
        whole_units(F.col("convexity_pnl")).alias("convexity_pnl"),
    )


def _short_labels() -> Column:
    return F.array(*[F.struct(F.lit(s).alias("shock_type"), F.lit(short).alias("short")) for s, short in SHORT_SHOCK_LABELS])


def pnl_grid(pnl: DataFrame, modelled_curves: DataFrame) -> DataFrame:
    """Level x slope sigma grid per modelled curve: PC1 P&L plus PC2 P&L, in thousands.

    The two single-factor portfolio P&Ls are added; the joint shock is not
    repriced. A missing sum counts as 0. The 4 x 4 pairs come from exploding
    the shock list twice within each curve's row, not from joining tables.
    """
    sums = pnl.where(F.col("pc").isin(1, 2)).groupBy("curve_id", "pc", "shock_type").agg(F.sum("total_pnl").alias("s"))
    pairs = modelled_curves.select("curve_id").distinct().select(
        "curve_id", F.inline(_short_labels()).alias("s1", "pc1_shock")
    ).select("*", F.inline(_short_labels()).alias("s2", "pc2_shock"))
    s1 = sums.where("pc = 1").select("curve_id", F.col("shock_type").alias("s1"), F.col("s").alias("v1"))
    s2 = sums.where("pc = 2").select("curve_id", F.col("shock_type").alias("s2"), F.col("s").alias("v2"))
    grid = pairs.join(s1, ["curve_id", "s1"], "left").join(s2, ["curve_id", "s2"], "left")
    return grid.select(
        "curve_id", "pc1_shock", "pc2_shock",
        ((F.coalesce(F.col("v1"), F.lit(0.0)) + F.coalesce(F.col("v2"), F.lit(0.0))) / 1000).alias("pnl_thousands"),
    )


def key_scenario_attribution(pnl: DataFrame, modelled_curves: DataFrame) -> DataFrame:
    """P&L in thousands per position and per curve total under the five key scenarios.

    The total row has a NULL ``position_id``; a curve without positions still
    gets total rows of 0.
    """
    key = F.lit(False)
    for pc, shock in KEY_SCENARIOS:
        key = key | ((F.col("pc") == pc) & (F.col("shock_type") == shock))
    rows = pnl.where(key)
    per_position = rows.select("curve_id", "pc", "shock_type", "position_id", (F.col("total_pnl") / 1000).alias("pnl_thousands"))
    sums = rows.groupBy("curve_id", "pc", "shock_type").agg(F.sum("total_pnl").alias("_s"))
    scen = F.array(*[F.struct(F.lit(pc).alias("pc"), F.lit(s).alias("shock_type")) for pc, s in KEY_SCENARIOS])
    totals = (
        modelled_curves.select("curve_id").distinct().select("curve_id", F.inline(scen))
        .join(sums, ["curve_id", "pc", "shock_type"], "left")
        .select("curve_id", "pc", "shock_type", F.lit(None).cast("bigint").alias("position_id"),
                (F.coalesce(F.col("_s"), F.lit(0.0)) / 1000).alias("pnl_thousands"))
    )
    return per_position.unionByName(totals)


def joint_shocked_wide(base: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per curve and sigma pair (s1 for PC1, s2 for PC2): base + (shift1 + shift2) / 100."""
    sw = shifts_wide(scenarios.where(F.col("pc").isin(1, 2)))
    short = dict(SHORT_SHOCK_LABELS)
    sigma = list(short)
    one = sw.where((F.col("pc") == 1) & F.col("shock_type").isin(*sigma)).select(
        "curve_id", F.col("shock_type").alias("pc1_shock"), *[F.col("s_" + c).alias("a_" + c) for c in WIDE_COLS]
    )
    two = sw.where((F.col("pc") == 2) & F.col("shock_type").isin(*sigma)).select(
        "curve_id", F.col("shock_type").alias("pc2_shock"), *[F.col("s_" + c).alias("b_" + c) for c in WIDE_COLS]
    )
    pairs = one.join(two, "curve_id")
    joined = base.join(pairs, "curve_id")
    return joined.select(
        "curve_id", "pc1_shock", "pc2_shock",
        *[(F.col(c) + (F.coalesce(F.col("a_" + c), F.lit(0.0)) + F.coalesce(F.col("b_" + c), F.lit(0.0))) / 100).alias(c)
          for c in WIDE_COLS],
    )


def joint_shock_grid_pnl(priced: DataFrame, base: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Full repricing of each modelled curve's positions under joint level and slope shocks.

    P&L is summed per curve and pair, in thousands; a curve without valid
    positions gets 0 for every pair. Because only the curve total is wanted
    and a price is linear in the face amount, positions are first summed
    into (curve, maturity, frequency) cells of ``sum N c / m``, ``sum N`` and
    base bond value; each cell is then revalued under the 16 joint curves
    (the notional a swap subtracts cancels in the P&L).
    """
    shocked = joint_shocked_wide(base, scenarios)
    cell = ("curve_id", "maturity_years", "payments_per_year")
    cells = priced.groupBy(*cell).agg(
        F.sum(F.col("notional") * F.col("coupon_rate") / F.col("payments_per_year")).alias("_c"),
        F.sum("notional").alias("_n"),
        F.sum("bond_price").alias("_base"),
    )
    spread = cells.repartition(cells.sparkSession.sparkContext.defaultParallelism * 4, *cell)
    joined = join_small_side(spread, shocked, ["curve_id"], "inner", salt_by=list(cell))
    y = interpolate_rate(F.col("maturity_years"), [F.col(c) / 100 for c in WIDE_COLS], TENOR_YEARS)
    a, v = annuity_and_discount(y, coupon_periods(F.col("maturity_years"), F.col("payments_per_year")), F.col("payments_per_year"))
    sums = joined.groupBy("curve_id", "pc1_shock", "pc2_shock").agg(
        F.sum(F.col("_c") * a + F.col("_n") * v - F.col("_base")).alias("_s")
    )
    return (
        shocked.select("curve_id", "pc1_shock", "pc2_shock")
        .join(sums, ["curve_id", "pc1_shock", "pc2_shock"], "left")
        .select("curve_id", "pc1_shock", "pc2_shock", (F.coalesce(F.col("_s"), F.lit(0.0)) / 1000).alias("pnl_thousands"))
    )


def scenario_pnl_by_currency(pnl: DataFrame, curves: DataFrame) -> DataFrame:
    """Scenario P&L summed by the currency of each position's curve.

    Totals are first reduced per curve and scenario, so only a handful of
    rows per curve meet the currency lookup; positions on curves absent from
    the curve table drop out at that join.
    """
    per_curve = pnl.groupBy("curve_id", "pc", "shock_type").agg(
        _n_positions(pnl).alias("n"), F.sum("total_pnl").alias("t")
    )
    return per_curve.join(curves.select("curve_id", "currency"), "curve_id").groupBy("currency", "pc", "shock_type").agg(
        F.sum("n").alias("n_positions"), F.sum("t").alias("total_pnl")
    )


def scenario_pnl_explain(book_totals: DataFrame, residual_limit: float = 0.05) -> DataFrame:
    """Share of each book's scenario P&L that duration and convexity explain.

    Shares are signed, add up to 1 and are NULL for a P&L of less than a cent. ``large_residual`` marks rows whose
    unexplained part exceeds ``residual_limit`` of the total by more than a cent.
    """
    total = F.col("total_pnl")
    shares = [
        F.when(F.abs(total) >= 0.01, F.col(f"{part}_pnl") / total).alias(f"{part}_share")
        for part in ("duration", "convexity", "residual")
    ]
    large = F.abs("residual_pnl") - residual_limit * F.abs(total) > 0.01
    return book_totals.select("book_id", "pc", "shock_type", "total_pnl", "residual_pnl", *shares,
                              F.coalesce(large, F.lit(False)).alias("large_residual"))

"""Risk figures from key-rate sensitivities, without repricing the book again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.functions import bond_price
from curvewise.grid import BUMP, N_FACTORS, TENOR_YEARS, TENORS, WIDE_COLS, wide_col
from curvewise.operators.joins import join_small_side

# Standard normal quantile of 99%.
NORMAL_99 = 2.3263478740408408
# Par bonds that hedge the three factors, by tenor; they pay twice a year.
HEDGE_TENORS = ("2Y", "10Y", "30Y")


def factor_dv01(book_key_rates: DataFrame, scenarios: DataFrame) -> DataFrame:
    """P&L of each book for a one-sigma rise of each factor (NULL book its own group).

    ``book_key_rates`` holds value changes per book, curve and tenor for one basis point; each is scaled by the
    factor's one-sigma shift of that curve and tenor. Curves without a factor model don't count.
    """
    shifts = scenarios.where(F.col("shock_type") == "1-sigma").select("curve_id", "tenor", "pc", "shift_bps")
    moved = join_small_side(book_key_rates, shifts, ["curve_id", "tenor"], salt_by=["book_id"])
    return moved.groupBy("book_id", "pc").agg(
        # Every position has a row for each tenor, so one tenor counts them all.
        F.sum(F.when(F.col("tenor") == TENORS[0], F.col("n_positions")).otherwise(F.lit(0))).alias("n_positions"),
        F.sum(F.col("value_change") * F.col("shift_bps")).alias("factor_pnl"),
    )


def delta_normal_var(book_key_rates: DataFrame, changes: DataFrame) -> DataFrame:
    """One-day 99% VaR per book and curve, taking daily curve changes as normal with mean 0.

    ``changes`` is wide, in percentage points. The variance is the quadratic form of the book's key-rate
    sensitivities and the population covariance of the curve's changes in basis points.
    """
    pairs = [(i, j) for i in range(len(TENORS)) for j in range(i, len(TENORS))]
    moves = changes.groupBy("curve_id").agg(
        F.count(F.lit(1)).alias("n_dates"),
        *[(F.covar_pop(WIDE_COLS[i], WIDE_COLS[j]) * 1e4).alias(f"_cov_{i}_{j}") for i, j in pairs],
    )
    books = book_key_rates.groupBy("book_id", "curve_id").agg(
        *[F.sum(F.when(F.col("tenor") == t, F.col("value_change"))).alias(f"_d_{i}") for i, t in enumerate(TENORS)]
    )
    variance = F.lit(0.0)
    for i, j in pairs:
        variance = variance + F.col(f"_d_{i}") * F.col(f"_d_{j}") * F.col(f"_cov_{i}_{j}") * (1 if i == j else 2)
    return join_small_side(books, moves, ["curve_id"], salt_by=["book_id"]).select(
        "book_id", "curve_id", "n_dates", (NORMAL_99 * F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("var_99")
    )


def factor_hedge(book_key_rates: DataFrame, base: DataFrame, scenarios: DataFrame) -> DataFrame:
    """(book_id, curve_id, bond, hedge_notional): face amounts of par bonds that leave a book no factor risk on a curve.

    Each bond matures on a grid tenor, so only that tenor's yield moves its value. For the three factors this gives three
    equations in the bonds' values per basis point, solved by determinants. Curves without a factor model have no
    rows; where the factors are not independent at these tenors, the amounts are NULL.
    """
    one_sigma = scenarios.where(F.col("shock_type") == "1-sigma").select("curve_id", "tenor", "pc", "shift_bps")
    pcs = range(1, N_FACTORS + 1)
    moved = join_small_side(book_key_rates, one_sigma, ["curve_id", "tenor"], salt_by=["book_id"])
    risk = moved.groupBy("book_id", "curve_id").agg(
        *[F.sum(F.when(F.col("pc") == pc, F.col("value_change") * F.col("shift_bps"))).alias(f"_r{pc}") for pc in pcs]
    )
    shifts = one_sigma.groupBy("curve_id").agg(*[
        F.max(F.when((F.col("pc") == pc) & (F.col("tenor") == t), F.col("shift_bps"))).alias(f"_s{pc}_{t}") for pc in pcs for t in HEDGE_TENORS
    ])
    values = []
    for t in HEDGE_TENORS:
        rate, periods = F.col(wide_col(t)) / 100, F.lit(int(2 * TENOR_YEARS[TENORS.index(t)]))
        values.append((bond_price(F.lit(1.0), rate, rate + BUMP, periods, F.lit(2)) - 1).alias("_v_" + t))
    curves = base.select("curve_id", *values).join(shifts, "curve_id")
    # A column of shifts for each bond, and the book's risk with the sign turned.
    columns = {t: [F.col(f"_s{pc}_{t}") for pc in pcs] for t in HEDGE_TENORS}
    wanted = [-F.col(f"_r{pc}") for pc in pcs]

    def determinant(a, b, c):
        return a[0] * (b[1] * c[2] - b[2] * c[1]) - b[0] * (a[1] * c[2] - a[2] * c[1]) + c[0] * (a[1] * b[2] - a[2] * b[1])

    whole = determinant(*columns.values())
    bonds = [
        F.struct(F.lit(t).alias("bond"), F.try_divide(determinant(*{**columns, t: wanted}.values()), whole * F.col("_v_" + t)).alias("hedge_notional"))
        for t in HEDGE_TENORS
    ]
    return join_small_side(risk, curves, ["curve_id"], salt_by=["book_id"]).select("book_id", "curve_id", F.inline(F.array(*bonds)))

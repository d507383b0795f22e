import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from curvewise.grid import TENORS, WIDE_COLS
from curvewise.operators import scenarios, shocks, valuation
from curvewise.operators.joins import join_small_side
from tests.helpers import SAMPLE_CURVE_PCT, positions, wide_curve

# A level shock of two sigmas on the sample curve, in basis points, 1M to 30Y.
LEVEL_2SIGMA_BPS = (
    3.9096360821998988, 4.351074906651882, 4.89116802033298, 6.329235373125368, 8.938239266725477,
    10.90153498532271, 10.28379824732912, 9.314435796940797, 8.866620979027124,
)
# Expected P&L of the par book under that shock: total, duration, convexity, residual.
GOLDEN_PNL = {
    1: (-1710.648364, -1712.511147, 1.864412, -0.001630),
    2: (-8334.036883, -8375.377397, 41.488379, -0.147865),
    3: (-14006.492091, -14150.749943, 145.391089, -1.133237),
    4: (-4927.209405, -4941.333344, 14.153778, -0.029839),
}
BOOK = [(1, 7, "UST", "bond", 2.0), (2, 7, "UST", "bond", 10.0), (3, 7, "UST", "bond", 30.0), (4, 7, "UST", "swap", 5.0)]


def _shifts(spark, curve_id, pc, shock_type, bps):
    return spark.createDataFrame(
        [(curve_id, pc, shock_type, t, float(b)) for t, b in zip(TENORS, bps)],
        "curve_id string, pc int, shock_type string, tenor string, shift_bps double",
    )


@pytest.fixture()
def priced(spark):
    base = wide_curve(spark, "UST", SAMPLE_CURVE_PCT).drop("as_of")
    book = positions(spark, [(p, b, c, t, m, None, 2, 1_000_000.0) for p, b, c, t, m in BOOK])
    return base, valuation.price_positions(book, base)


def test_golden_level_shock_pnl(spark, priced):
    base, book = priced
    shocked = shocks.shocked_wide(base, _shifts(spark, "UST", 1, "2-sigma", LEVEL_2SIGMA_BPS))
    rows = scenarios.scenario_pnl(book, shocked).collect()
    assert len(rows) == 4
    for r in rows:
        total, dur, conv, res = GOLDEN_PNL[r.position_id]
        assert r.total_pnl == pytest.approx(total, abs=1e-5)
        assert r.duration_pnl == pytest.approx(dur, abs=1e-5)
        assert r.convexity_pnl == pytest.approx(conv, abs=1e-5)
        assert r.residual_pnl == pytest.approx(res, abs=1e-5)
        assert r.total_pnl == pytest.approx(r.duration_pnl + r.convexity_pnl + r.residual_pnl, abs=1e-9)


def test_zero_shock_and_missing_tenor(spark, priced):
    base, book = priced
    zero = _shifts(spark, "UST", 2, "1-sigma", [0.0] * 9)
    partial = _shifts(spark, "UST", 3, "2-sigma", [5.0] * 9).where(F.col("tenor") != "30Y")
    shocked = shocks.shocked_wide(base, zero.unionByName(partial))
    pnl = scenarios.scenario_pnl(book, shocked).toPandas()
    assert (pnl[pnl.pc == 2].total_pnl == 0).all()
    curve = shocks.shocked_curves_long(base, partial).toPandas().set_index("tenor")
    assert curve.loc["30Y", "yield_pct"] == curve.loc["30Y", "base_yield_pct"]
    assert curve.loc["10Y", "yield_pct"] == pytest.approx(4.08 + 0.05)


def test_rounded_totals_and_drilldown(spark, priced):
    base, book = priced
    shocked = shocks.shocked_wide(base, _shifts(spark, "UST", 1, "2-sigma", LEVEL_2SIGMA_BPS))
    pnl = scenarios.scenario_pnl(book, shocked)
    tot = scenarios.scenario_totals(pnl).first()
    assert tot.total_pnl == float(np.rint(sum(v[0] for v in GOLDEN_PNL.values())))
    drill = {r.position_id: r for r in scenarios.scenario_drilldown(pnl).collect()}
    assert drill[1].delta_yield_bps == 8.94 and drill[1].total_pnl == -1711.0


def test_pnl_grid_adds_single_factor_totals(spark, priced):
    base, book = priced
    rows = []
    for pc in (1, 2):
        for s, k in (("1-sigma", 1), ("2-sigma", 2), ("-1-sigma", -1), ("-2-sigma", -2)):
            rows.append(_shifts(spark, "UST", pc, s, [k * (3.0 if pc == 1 else (i - 4)) for i in range(9)]))
    scen = rows[0]
    for r in rows[1:]:
        scen = scen.unionByName(r)
    pnl = scenarios.scenario_pnl(book, shocks.shocked_wide(base, scen))
    grid = scenarios.pnl_grid(pnl, spark.createDataFrame([("UST",), ("EMPTY",)], "curve_id string")).toPandas()
    assert len(grid) == 32
    assert (grid[grid.curve_id == "EMPTY"].pnl_thousands == 0).all()
    sums = pnl.groupBy("pc", "shock_type").agg(F.sum("total_pnl").alias("s")).toPandas().set_index(["pc", "shock_type"]).s
    cell = grid[(grid.curve_id == "UST") & (grid.pc1_shock == "2s") & (grid.pc2_shock == "-1s")].pnl_thousands.iloc[0]
    assert cell == pytest.approx((sums[(1, "2-sigma")] + sums[(2, "-1-sigma")]) / 1000, rel=1e-12)
    joint = scenarios.joint_shock_grid_pnl(book, base, scen).toPandas()
    assert len(joint) == 16


def test_worst_scenario_ties_go_to_smaller_pc_then_shock_order(spark):
    totals = spark.createDataFrame(
        [(1, 2, "1-sigma", -5.0), (1, 1, "-2-sigma", -5.0), (1, 1, "2-sigma", -5.0), (2, 3, "Historical -Extreme", -1.0)],
        "book_id bigint, pc int, shock_type string, total_pnl double",
    )
    got = {r.book_id: (r.pc, r.shock_type) for r in scenarios.worst_scenario_per_book(totals).collect()}
    assert got == {1: (1, "2-sigma"), 2: (3, "Historical -Extreme")}


def _brute_force_history(book: pd.DataFrame, base: dict, changes: pd.DataFrame) -> pd.DataFrame:
    """Reprice every position on every shifted curve in plain Python."""
    years = [1 / 12, 0.25, 0.5, 1, 2, 5, 10, 20, 30]
    out = []
    for ch in changes.itertuples():
        knots = [(base[c] + getattr(ch, c)) / 100 for c in WIDE_COLS]
        for p in book[book.curve_id == ch.curve_id].itertuples():
            y = float(np.interp(p.maturity_years, years, knots))
            m, n, N, c = p.payments_per_year, int(p.maturity_years * p.payments_per_year), p.notional, p.coupon_rate
            r = y / m
            C = N * c / m
            price = N if n == 0 else (C * n + N if r == 0 else C * (1 - (1 + r) ** (-n)) / r + N / (1 + r) ** n)
            new = price - N if p.type == "swap" else price
            out.append((p.book_id, ch.curve_id, ch.obs_date, new - p.price))
    df = pd.DataFrame(out, columns=["book_id", "curve_id", "obs_date", "pnl"])
    return df.groupby(["book_id", "curve_id", "obs_date"], dropna=False).agg(n=("pnl", "size"), total=("pnl", "sum")).reset_index()


def test_salted_join_equals_broadcast_join(spark, sf01):
    from curvewise.plans.stages import DeskStages

    s = DeskStages.from_folder(spark, sf01)
    book = s.valid_positions.select("position_id", "curve_id", "maturity_years")
    base = s.base
    a = join_small_side(book, base, ["curve_id"], "inner", salt_by=["position_id"])
    b = join_small_side(book, base, ["curve_id"], "inner", salt_by=["position_id"], max_broadcast_rows=0, salt_buckets=5)
    assert "BroadcastHashJoin" in a._jdf.queryExecution().executedPlan().toString()
    cols = sorted(a.columns)
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert a.count() == b.count()
    left = join_small_side(s.current_positions, base.select("curve_id"), ["curve_id"], "left",
                           salt_by=["position_id"], max_broadcast_rows=0, salt_buckets=3)
    assert left.count() == s.current_positions.count()


def test_salted_semi_and_anti_joins_keep_their_meaning(spark):
    big = spark.createDataFrame([(i, f"C{i % 3}") for i in range(200)], "position_id bigint, curve_id string")
    small = spark.createDataFrame([("C0",), ("C2",), ("C9",)], "curve_id string")
    for how in ("left_semi", "left_anti"):
        plain = join_small_side(big, small, ["curve_id"], how, salt_by=["position_id"])
        salted = join_small_side(big, small, ["curve_id"], how, salt_by=["position_id"], max_broadcast_rows=0, salt_buckets=7)
        assert sorted(plain.collect()) == sorted(salted.collect())
    assert join_small_side(big, small, ["curve_id"], "left_anti", salt_by=["position_id"]).count() == sum(1 for i in range(200) if i % 3 == 1)

"""Jobs without a SQL statement, checked against NumPy and pandas recomputations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from curvewise.grid import TENOR_YEARS, TENORS, WIDE_COLS
from curvewise.operators import factors, scenarios
from curvewise.plans import curve_jobs, factor_jobs, scenario_jobs
from curvewise.plans.stages import DeskStages


@pytest.fixture(scope="module")
def stages(spark, sf01):
    return DeskStages.from_folder(spark, sf01)


@pytest.fixture(scope="module")
def changes(stages):
    return stages.changes.toPandas().sort_values(["curve_id", "obs_date"])


def _fit(d: np.ndarray):
    mu, sd = d.mean(0), d.std(0)
    sd[sd < 2.2e-15] = 1.0
    z = (d - mu) / sd
    w, v = np.linalg.eigh(z.T @ z / len(z))
    top = v[:, np.argsort(w)[::-1][:3]].T.copy()
    if top[0].mean() < 0:
        top[0] *= -1
    if top[1, TENORS.index("30Y")] < 0:
        top[1] *= -1
    if top[2, TENORS.index("10Y")] > 0:
        top[2] *= -1
    return mu, sd, z, top


def test_approx_percentiles_meet_the_rank_bound(spark, sf01, stages):
    got = factor_jobs.approx_score_percentiles(spark, sf01).toPandas()
    scores = stages.scores.toPandas()
    for r in got.itertuples():
        s = np.sort(scores[(scores.curve_id == r.curve_id) & (scores.pc == r.pc)].score.to_numpy())
        n = len(s)
        for q, v in ((0.01, r.p01), (0.05, r.p05), (0.95, r.p95), (0.99, r.p99)):
            assert v in s
            assert abs(np.sum(s <= v) - q * n) <= 0.01 * n


def test_score_new_changes_matches_numpy(spark, sf01, changes):
    got = factor_jobs.score_new_changes(spark, sf01).toPandas()
    for cid, g in changes.groupby("curve_id"):
        d = g[list(WIDE_COLS)].to_numpy()
        mu, sd, _, top = _fit(d[:-60])
        want = ((d[-60:] - mu) / sd) @ top.T
        mine = got[got.curve_id == cid].pivot(index="obs_date", columns="pc", values="score").sort_index()
        np.testing.assert_allclose(mine.to_numpy(), want, atol=1e-9)


def test_reconstruction_error_matches_numpy(spark, sf01, changes):
    got = factor_jobs.pca_reconstruction_error(spark, sf01).toPandas()
    for cid, g in changes.groupby("curve_id"):
        _, _, z, top = _fit(g[list(WIDE_COLS)].to_numpy())
        resid = z - (z @ top.T) @ top
        mine = got[got.curve_id == cid].sort_values("obs_date")
        np.testing.assert_allclose(mine.rmse_z, np.sqrt((resid**2).mean(1)), atol=1e-9)
        np.testing.assert_allclose(mine.share_explained, 1 - (resid**2).sum(1) / (z**2).sum(1), atol=1e-9)


def test_rolling_loadings_match_numpy_on_each_window(spark, sf01, changes):
    got = factor_jobs.rolling_factor_loadings(spark, sf01, window=250, step=21).toPandas()
    for cid, g in changes.groupby("curve_id"):
        d = g[list(WIDE_COLS)].to_numpy()
        dates = g.obs_date.to_numpy()
        ends = [250 + k * 21 for k in range((len(d) - 250) // 21 + 1)] if len(d) >= 250 else []
        mine = got[got.curve_id == cid]
        assert sorted(mine.window_end.unique()) == sorted(dates[e - 1] for e in ends)
        for e in ends[:: max(1, len(ends) // 4)]:
            _, _, _, top = _fit(d[e - 250:e])
            w = mine[mine.window_end == dates[e - 1]]
            mat = np.zeros((3, 9))
            for r in w.itertuples():
                mat[r.pc - 1, TENORS.index(r.tenor)] = r.loading
            np.testing.assert_allclose(mat, top, atol=1e-8)


def test_scenario_rollups_match_pandas(spark, sf01, stages):
    pnl = stages.pnl.toPandas()
    books = scenarios.book_scenario_totals(stages.pnl).toPandas()
    want = pnl.groupby(["book_id", "pc", "shock_type"], dropna=False).agg(
        n_positions=("position_id", "size"), total_pnl=("total_pnl", "sum"), residual_pnl=("residual_pnl", "sum")
    ).reset_index()
    merged = want.merge(books, on=["book_id", "pc", "shock_type"], suffixes=("", "_got"))
    assert len(merged) == len(want) == len(books)
    assert (merged.n_positions == merged.n_positions_got).all()
    np.testing.assert_allclose(merged.total_pnl_got, merged.total_pnl, rtol=1e-9, atol=1e-6)
    currency = scenario_jobs.scenario_pnl_by_currency(spark, sf01).toPandas()
    curves = stages.tables.curves().toPandas()[["curve_id", "currency"]]
    want_ccy = pnl.merge(curves, on="curve_id").groupby(["currency", "pc", "shock_type"]).agg(
        n_positions=("position_id", "size"), total_pnl=("total_pnl", "sum")).reset_index()
    m2 = want_ccy.merge(currency, on=["currency", "pc", "shock_type"], suffixes=("", "_got"))
    assert len(m2) == len(want_ccy) == len(currency)
    np.testing.assert_allclose(m2.total_pnl_got, m2.total_pnl, rtol=1e-9, atol=1e-6)
    attribution = scenarios.key_scenario_attribution(stages.pnl, stages.modelled_curves).toPandas()
    totals = attribution[attribution.position_id.isna()]
    assert len(totals) == 5 * pnl.curve_id.nunique()
    for r in totals.itertuples():
        s = pnl[(pnl.curve_id == r.curve_id) & (pnl.pc == r.pc) & (pnl.shock_type == r.shock_type)].total_pnl.sum()
        assert r.pnl_thousands == pytest.approx(s / 1000, rel=1e-9, abs=1e-9)


def _price(face, c, y, t, m):
    n = int(t * m)
    r = y / m
    cp = face * c / m
    if n == 0 or c == y:
        return face
    return cp * n + face if r == 0 else cp * (1 - (1 + r) ** (-n)) / r + face / (1 + r) ** n


def test_joint_grid_matches_full_repricing(spark, sf01, stages):
    got = scenario_jobs.joint_shock_grid_pnl(spark, sf01).toPandas()
    book = stages.priced.toPandas()
    base = stages.base.toPandas().set_index("curve_id")
    shifts = stages.scenarios.toPandas()
    for r in got.sample(n=min(6, len(got)), random_state=1).itertuples():
        def shift(pc, shock):
            s = shifts[(shifts.curve_id == r.curve_id) & (shifts.pc == pc) & (shifts.shock_type == shock)]
            return s.set_index("tenor").shift_bps.reindex(list(TENORS)).to_numpy()
        knots = (base.loc[r.curve_id, list(WIDE_COLS)].to_numpy(float)
                 + (shift(1, r.pc1_shock) + shift(2, r.pc2_shock)) / 100) / 100
        total = 0.0
        for p in book[book.curve_id == r.curve_id].itertuples():
            y = float(np.interp(p.maturity_years, TENOR_YEARS, knots))
            value = _price(p.notional, p.coupon_rate, y, p.maturity_years, p.payments_per_year)
            total += (value - p.notional if p.type == "swap" else value) - p.price
        assert r.pnl_thousands == pytest.approx(total / 1000, rel=1e-9, abs=1e-6)


def test_curve_knots_are_the_base_curve_in_decimal(spark, sf01, stages):
    got = curve_jobs.curve_knots(spark, sf01).toPandas().set_index("curve_id")
    base = stages.base.toPandas().set_index("curve_id")
    for cid, r in got.iterrows():
        assert [k["years"] for k in r.knots] == list(TENOR_YEARS)
        np.testing.assert_allclose([k["rate"] for k in r.knots], base.loc[cid, list(WIDE_COLS)].to_numpy(float) / 100)

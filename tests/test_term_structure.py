"""Zero curves, fitted curves and quote outliers against figures worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
from statistics import median

import numpy as np
import pytest

from curvewise.grid import TENOR_YEARS, TENORS, WIDE_COLS
from curvewise.operators import quote_checks, term_structure
from tests.helpers import SAMPLE_CURVE_PCT


def history(spark, rows):
    days = [("A", dt.date(2024, 1, 1) + dt.timedelta(i), *[None if v is None else float(v) for v in row]) for i, row in enumerate(rows)]
    return spark.createDataFrame(days, "curve_id string, obs_date date, " + ", ".join(f"{c} double" for c in WIDE_COLS))


def test_discount_factors_price_par_bonds_at_par(spark):
    steep = [-0.5, -0.4, -0.2, 0, 1, 6, 12, 15, 16]
    got = term_structure.zero_curves(history(spark, [SAMPLE_CURVE_PCT, steep])).toPandas().sort_values(["obs_date", "months"])
    for (_, rows), curve in zip(got.groupby("obs_date"), (SAMPLE_CURVE_PCT, steep)):
        assert rows.months.tolist() == list(range(6, 361, 6))
        factors = rows.discount_factor.to_numpy()
        half = np.interp(rows.months / 12, TENOR_YEARS, curve) / 200
        np.testing.assert_allclose(half * np.cumsum(factors) + factors, 1, atol=1e-12)
        above = factors > 0
        np.testing.assert_allclose(rows.zero_rate[above], -np.log(factors[above]) / (rows.months[above] / 12), atol=1e-12)
        assert rows.zero_rate[~above].isna().all()
    first = got.set_index("months").iloc[:60]
    assert [round(first.discount_factor[m], 8) for m in (6, 60, 360)] == [0.98227003, 0.83423233, 0.23113787]


def test_fitted_shape(spark):
    wide = history(spark, [SAMPLE_CURVE_PCT, [4] * 9])
    first, flat = term_structure.curve_shape_fit(wide).orderBy("obs_date").collect()
    assert tuple(first)[2:] == pytest.approx((4.82115475, -0.94973426, -3.17535390, 10.69118316), abs=1e-7)
    assert tuple(flat)[2:] == pytest.approx((4, 0, 0, 0), abs=1e-9)


def outliers_one_by_one(rows, limit: float) -> dict:
    moves, last = {}, {}
    for i, row in enumerate(rows):
        for t, y in zip(TENORS, row):
            if y is not None:
                if t in last:
                    moves[i, t] = y - last[t]
                last[t] = y
    middle = {i: median(m for (j, _), m in moves.items() if j == i) for i, _ in moves}
    own = {k: m - middle[k[0]] for k, m in moves.items()}
    found = {}
    for t in TENORS:
        days = sorted(i for i, s in own if s == t)
        usual = median(abs(own[i, t]) for i in days) if days else 0
        for i, j in zip(days, days[1:]):
            a, b = own[i, t], own[j, t]
            if a * b < 0 and usual >= 1e-9 and (score := min(abs(a), abs(b)) / (1.4826 * usual)) > limit:
                found[i, t] = (rows[i][TENORS.index(t)], pytest.approx(np.sign(a) * min(abs(a), abs(b))), pytest.approx(score))
    return found


def test_outliers_jump_away_and_back(spark):
    rng = np.random.default_rng(6)
    rows = [[None if rng.random() < 0.1 else float(y) for y in row] for row in np.round(np.cumsum(rng.normal(0, 0.05, (120, 9)), axis=0) + 4, 3)]
    rows[40][3], rows[70][8], rows[71][8], rows[90] = 40.0, 1.0, None, [y and y + 3 for y in rows[90]]
    for row in rows:
        row[0] = 2.0  # never moves
    got = quote_checks.quote_outliers(history(spark, rows), 2.5).collect()
    found = {((r.obs_date - dt.date(2024, 1, 1)).days, r.tenor): (r.yield_pct, r.excess_pct, r.score) for r in got}
    assert found == outliers_one_by_one(rows, 2.5) and {(40, "1Y"), (70, "30Y")} <= found.keys()

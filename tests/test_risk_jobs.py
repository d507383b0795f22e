"""Hedges, backtests and explanations of risk against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from curvewise.grid import TENOR_YEARS, TENORS, WIDE_COLS
from curvewise.operators import sensitivities, valuation
from curvewise.plans.stages import DeskStages
from tests.helpers import SAMPLE_CURVE_PCT, positions, wide_curve


@pytest.fixture(scope="module")
def desk(spark, odd_dir):
    return DeskStages.from_folder(spark, odd_dir)


@pytest.fixture(scope="module")
def clean(desk):
    """Dates and yields of each curve."""
    frame = desk.clean.toPandas().sort_values("obs_date")
    return {c: (g.obs_date.tolist(), g[list(WIDE_COLS)].to_numpy()) for c, g in frame.groupby("curve_id")}


@pytest.fixture(scope="module")
def book(desk):
    return desk.priced.toPandas()


def bond_value(p, curve) -> float:
    """A position's bond value on a curve in percent, coupon by coupon."""
    r = np.interp(p.maturity_years, TENOR_YEARS, curve) / 100 / p.payments_per_year
    n = math.floor(p.maturity_years * p.payments_per_year)
    coupon = p.notional * p.coupon_rate / p.payments_per_year
    return coupon * sum((1 + r) ** -t for t in range(1, n + 1)) + p.notional * (1 + r) ** -n


def keyed(frame: pd.DataFrame, *keys: str) -> dict:
    """Rows by key; a NULL key is None."""
    return {tuple(None if pd.isna(k) else k for k in (getattr(r, c) for c in keys)): r for r in frame.itertuples()}


def close(got, want) -> bool:
    return abs(got - want) <= max(0.01, 1e-7 * abs(want))


def test_hedge_of_a_par_bond_is_the_opposite_bond(spark):
    base = wide_curve(spark, "A", SAMPLE_CURVE_PCT)
    own = valuation.price_positions(positions(spark, [(1, None, "A", "bond", 2.0, None, 2, 5e6)]), base.drop("as_of"))
    shifts = np.random.default_rng(1).normal(0, 5, (3, 9))
    rows = [("A", pc + 1, "1-sigma", t, float(shifts[pc, i])) for pc in range(3) for i, t in enumerate(TENORS)]
    scenarios = spark.createDataFrame([*rows, ("A", 1, "2-sigma", "2Y", 99.0)], "curve_id string, pc int, shock_type string, tenor string, shift_bps double")
    got = sensitivities.factor_hedge(valuation.book_key_rate_dv01(own, base), base, scenarios).collect()
    assert [(r.book_id, r.bond) for r in got] == [(None, "2Y"), (None, "10Y"), (None, "30Y")]
    assert [r.hedge_notional for r in got] == [pytest.approx(n, abs=0.01) for n in (-5e6, 0, 0)]


def shift_pnl(spark, groups: dict):
    day = dt.date(2020, 1, 1)
    rows = [(book, curve, day + dt.timedelta(i), 1, float(v)) for (book, curve), values in groups.items() for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "book_id bigint, curve_id string, obs_date date, n_positions bigint, total_pnl double").repartition(3)

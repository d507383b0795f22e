"""Carry, due payments, values on zero rates and reverse stress against plain Python, payment by payment."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from curvewise.grid import TENOR_YEARS, TENORS, WIDE_COLS
from curvewise.operators import cash_flows, stress, term_structure, valuation
from curvewise.plans.stages import DeskStages
from tests.helpers import SAMPLE_CURVE_PCT, positions, wide_curve

BOOK = [
    (1, 7, "A", "bond", 2.0, 0.03, 2, 1e6), (2, 7, "A", "swap", 7.3, 0.041, 4, -2e6), (3, None, "A", "bond", 0.25, 0.05, 2, 1e6),
    (4, 7, "A", "bond", 35.0, None, 12, 3e5), (5, 8, "A", "swap", 0.05, 0.02, 1, 1e6), (6, None, "A", "bond", 1.0, None, 1, 5e6),
    (7, 8, "A", "bond", 11.1, 0.0, 1, 0.0), (8, 7, "A", "bond", 30.0, None, 2, 4e6), (9, 9, "B", "bond", 10.0, 0.02, 2, 1e6),
]
# The second curve is flat at 0, where annuities have no closed form.
CURVES = {"A": SAMPLE_CURVE_PCT, "B": (0.0,) * 9}


@pytest.fixture(scope="module")
def base(spark):
    return wide_curve(spark, "A", CURVES["A"]).union(wide_curve(spark, "B", CURVES["B"]))


@pytest.fixture(scope="module")
def priced(spark, base):
    return valuation.price_positions(positions(spark, BOOK), base.drop("as_of"))


def terms(row):
    """Yield, payments left, coupon and face of a position."""
    _, _, curve, _, years, rate, m, face = row
    y = np.interp(years, TENOR_YEARS, CURVES[curve]) / 100
    return y, math.floor(years * m), face * (y if rate is None else rate) / m, face


def bond_value(coupon, face, y, n, m) -> float:
    return coupon * sum((1 + y / m) ** -t for t in range(1, n + 1)) + face * (1 + y / m) ** -n


def rows_by(frame, *keys) -> dict:
    return {tuple(r[k] for k in keys): tuple(v for k, v in r.asDict().items() if k not in keys) for r in frame.collect()}


def test_carry_of_the_year_ahead(priced, base):
    want: dict = {}
    for row in BOOK:
        _, book, curve, kind, years, _, m, _ = row
        y, n, coupon, face = terms(row)
        later = max(years - 1, 0)
        left = math.floor(later * m)
        price = bond_value(coupon, face, y, n, m)
        income = (n - left) * coupon
        change = bond_value(coupon, face, np.interp(later, TENOR_YEARS, CURVES[curve]) / 100, left, m) - price
        cost = CURVES[curve][TENORS.index("1Y")] / 100 * (price if kind == "bond" else face)
        sums = want.setdefault((book, curve), np.zeros(5))
        sums += (1, income, change, cost, income + change - cost)
    got = rows_by(cash_flows.carry_rolldown(priced, base.drop("as_of")), "book_id", "curve_id")
    assert got == {k: pytest.approx(tuple(v), abs=0.01) for k, v in want.items()}


def test_one_year_par_bond_carries_nothing(spark, base):
    one = valuation.price_positions(positions(spark, [(1, 1, "A", "bond", 1.0, None, 2, 1e6)]), base.drop("as_of"))
    assert cash_flows.carry_rolldown(one, base.drop("as_of")).first().net_carry == pytest.approx(0, abs=1e-6)


def test_payments_by_year(spark, priced):
    want: dict = {}
    for row in BOOK:
        _, book, curve, kind, _, _, m, _ = row
        y, n, coupon, face = terms(row)
        flows = [(math.ceil(t / m), coupon, face if t == n and kind == "bond" else 0.0, t) for t in range(1, n + 1)]
        if n == 0 and kind == "bond":
            flows = [(1, 0.0, face, 0)]
        for year, c, f, t in flows:
            sums = want.setdefault((book, "EUR" if curve == "A" else None, year), np.zeros(3))
            sums += (c, f, (c + f) * (1 + y / m) ** -t)
    curves = spark.createDataFrame([("A", "EUR"), ("C", "USD")], "curve_id string, currency string")
    got = rows_by(cash_flows.cash_flow_ladder(priced, curves), "book_id", "currency", "year")
    assert got == {k: pytest.approx(tuple(v), abs=0.01) for k, v in want.items()}
    assert (8, "EUR", 1) in got and len(got) == 35 + 11 + 10 + 1  # a bond without face amount still has payments of 0


def test_values_on_zero_rates(priced, base):
    zero = term_structure.zero_curves(base.withColumnRenamed("as_of", "obs_date")).toPandas().sort_values("months")
    got = rows_by(cash_flows.zero_curve_valuation(priced, base), "position_id")
    prices = {r.position_id: r.price for r in priced.collect()}
    assert len(got) == len(BOOK)
    for row in BOOK:
        key, _, curve, kind, _, _, m, _ = row
        _, n, coupon, face = terms(row)
        own = zero[zero.curve_id == curve]
        worth = lambda t: math.exp(-np.interp(t / m, own.months / 12, own.zero_rate) * t / m)
        value = coupon * sum(worth(t) for t in range(1, n + 1)) + face * (worth(n) if n else 1) - (face if kind == "swap" else 0)
        assert got[key,] == pytest.approx((value, prices[key], value - prices[key]), abs=0.01)
    assert got[8,][2] == pytest.approx(0, abs=1e-4)  # a par bond of whole half-years


def test_reverse_stress_finds_the_first_move_that_costs_enough(spark, base):
    # Book 1 loses when rates rise and book 2 when they fall; book 3 is hedged; book 4 loses a little and then gains.
    rows = [
        (1, 1, "A", "bond", 10.0, None, 2, 1e6), (2, 2, "A", "bond", 5.0, 0.03, 2, -2e6), (3, 3, "A", "swap", 5.0, 0.03, 2, 2e6),
        (4, 3, "A", "swap", 5.0, 0.03, 2, -2e6), (5, 4, "A", "bond", 30.0, 0.04, 2, 1e6), (6, 4, "A", "bond", 2.0, 0.04, 2, -7e6),
        (7, 5, "A", "bond", 2.0, None, 2, 0.0), (8, None, "A", "bond", 30.0, None, 1, 1e6), (9, 1, "B", "bond", 30.0, None, 2, 9e9),
    ]
    book = valuation.price_positions(positions(spark, rows), base.drop("as_of"))
    shifts = {1: np.linspace(3, 9, 9), 2: np.linspace(-8, 8, 9), 3: np.zeros(9)}
    table = [("A", pc, kind, t, float(s[i] * k)) for pc, s in shifts.items() for i, t in enumerate(TENORS) for kind, k in (("1-sigma", 1), ("2-sigma", 2))]
    scenarios = spark.createDataFrame(table, "curve_id string, pc int, shock_type string, tenor string, shift_bps double")
    got = rows_by(stress.reverse_stress(book, base.drop("as_of"), scenarios), "book_id", "pc")
    owned = {b: [r for r in rows if r[1] == b and r[2] == "A"] for b in (1, 2, 3, 4, None)}
    assert got.keys() == {(b, pc) for b in owned for pc in shifts}

    def loss(own, pc, k) -> float:
        total = 0.0
        for row in own:
            y, n, coupon, face = terms(row)
            moved = np.interp(row[4], TENOR_YEARS, np.array(SAMPLE_CURVE_PCT) + k * shifts[pc] / 100) / 100
            total += bond_value(coupon, face, y, n, row[6]) - bond_value(coupon, face, moved, n, row[6])
        return total

    for (b, pc), found in got.items():
        own, target = owned[b], 0.01 * sum(abs(r[7]) for r in owned[b])
        for sign, k in zip((1, -1), found):
            before = np.linspace(0, 20 if k is None else k - 1e-6, 60)
            assert all(loss(own, pc, sign * x) < target for x in before)
            assert k is None or loss(own, pc, sign * (k + 1e-6)) >= target
    assert got[3, 1] == (None, None) and got[1, 1][0] and not got[1, 1][1] and got[2, 1][1]

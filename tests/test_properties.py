"""Property tests: random inputs against plain Python and NumPy, and invariances."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curvewise.functions import bond_price, coupon_periods, interpolate_rate
from curvewise.grid import TENOR_YEARS, TENORS, WIDE_COLS
from curvewise.operators import curves, scenarios, shocks, valuation
from curvewise.sources.tables import InputTables
from tests.helpers import positions, wide_curve

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

yields = st.lists(st.floats(min_value=-1.0, max_value=12.0, allow_nan=False), min_size=9, max_size=9)
maturities = st.lists(st.floats(min_value=0.01, max_value=45.0, allow_nan=False), min_size=1, max_size=20)


@SETTINGS
@given(curve=yields, mats=maturities)
def test_interpolation_matches_numpy(spark, curve, mats):
    df = spark.createDataFrame([(float(m),) for m in mats], "t double")
    rates = [F.lit(y / 100) for y in curve]
    got = [r.y for r in df.select(interpolate_rate(F.col("t"), rates, TENOR_YEARS).alias("y")).collect()]
    want = np.interp(mats, TENOR_YEARS, [y / 100 for y in curve])
    np.testing.assert_allclose(got, want, rtol=1e-13, atol=1e-15)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.floats(min_value=0.05, max_value=40.0), st.floats(min_value=0.0, max_value=0.12),
            st.floats(min_value=-0.01, max_value=0.12), st.sampled_from([1, 2, 4, 12]),
            st.sampled_from([1e5, -3e6, 0.0]),
        ),
        min_size=1,
        max_size=15,
    )
)
def test_bond_price_matches_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "t double, c double, y double, m int, n double")
    expr = bond_price(F.col("n"), F.col("c"), F.col("y"), coupon_periods(F.col("t"), F.col("m")), F.col("m"))
    got = [r.p for r in df.select(expr.alias("p")).collect()]
    for (t, c, y, m, face), p in zip(rows, got):
        n = int(t * m)
        r = y / m
        cpn = face * c / m
        want = face if n == 0 or c == y else (cpn * n + face if r == 0 else cpn * (1 - (1 + r) ** (-n)) / r + face / (1 + r) ** n)
        assert p == pytest.approx(want, rel=1e-12, abs=1e-6)


@SETTINGS
@given(bps=st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=9, max_size=9))
def test_mirrored_shocks_give_mirrored_first_order_pnl(spark, bps):
    base = wide_curve(spark, "C", (3.7, 3.7, 3.6, 3.5, 3.5, 3.6, 4.1, 4.7, 4.7)).drop("as_of")
    book = positions(spark, [(1, 1, "C", "bond", 7.3, None, 2, 1e6), (2, 1, "C", "swap", 12.0, 0.04, 4, -2e6)])
    priced = valuation.price_positions(book, base)
    rows = [("C", 1, "up", t, float(b)) for t, b in zip(TENORS, bps)] + [("C", 1, "down", t, -float(b)) for t, b in zip(TENORS, bps)]
    scen = spark.createDataFrame(rows, "curve_id string, pc int, shock_type string, tenor string, shift_bps double")
    pnl = scenarios.scenario_pnl(priced, shocks.shocked_wide(base, scen)).toPandas().set_index(["position_id", "shock_type"])
    for pid in (1, 2):
        up, down = pnl.loc[(pid, "up")], pnl.loc[(pid, "down")]
        assert up.duration_pnl == pytest.approx(-down.duration_pnl, rel=1e-9, abs=1e-9)
        assert up.convexity_pnl == pytest.approx(down.convexity_pnl, rel=1e-6, abs=1e-9)


def test_curves_do_not_affect_one_another(spark, data_root):
    raw = InputTables(spark, f"{data_root}/sf0.01").rate_quotes()
    all_curves = curves.clean_wide(curves.align_raw_quotes(raw))
    first = raw.select("curve_id").distinct().orderBy("curve_id").first().curve_id
    alone = curves.clean_wide(curves.align_raw_quotes(raw.where(F.col("curve_id") == first)))
    mine = all_curves.where(F.col("curve_id") == first)
    assert alone.exceptAll(mine).count() == 0 and mine.exceptAll(alone).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = InputTables(spark, f"{data_root}/odd").rate_quotes()
    a = curves.clean_wide(curves.align_raw_quotes(raw))
    b = curves.clean_wide(curves.align_raw_quotes(raw.repartition(13, "obs_date")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

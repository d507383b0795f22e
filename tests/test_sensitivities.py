"""Sums by cells against sums by position, and sensitivity figures against plain NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from curvewise.grid import TENORS, WIDE_COLS
from curvewise.operators import factors, scenarios, sensitivities
from curvewise.plans import scenario_jobs
from curvewise.plans.stages import DeskStages
from tests.helpers import assert_frames_close


@pytest.fixture(scope="module")
def desk(spark, odd_dir):
    return DeskStages.from_folder(spark, odd_dir)


def test_cell_sums_equal_position_sums(desk):
    by_position = scenarios.book_scenario_totals(desk.pnl).where("book_id is not null")
    by_cell = scenarios.book_scenario_totals(desk.book_cell_pnl).where("book_id is not null")
    assert_frames_close(by_cell, by_position, ["book_id", "pc", "shock_type"], rtol=1e-7, atol=0.01)
    sums = ["curve_id", "pc", "shock_type"]
    assert_frames_close(desk.curve_cell_pnl.groupBy(*sums).agg(F.sum("n_positions").alias("n"), F.sum("total_pnl").alias("t")),
                        desk.pnl.groupBy(*sums).agg(F.count("*").alias("n"), F.sum("total_pnl").alias("t")), sums, rtol=1e-7, atol=0.01)


def _key_rates(spark, book, values):
    rows = [(book, "A", t, 3, float(v)) for t, v in zip(TENORS, values)]
    return spark.createDataFrame(rows, "book_id bigint, curve_id string, tenor string, n_positions bigint, value_change double")


def test_factor_move_scales_key_rates(spark):
    d = [0, 0, 0, 0, -191.57, 0, 0, 0, 0]
    shifts = spark.createDataFrame([("A", 1, "1-sigma", t, 4.0) for t in TENORS] + [("A", 1, "2-sigma", "2Y", 8.0)],
                                   "curve_id string, pc int, shock_type string, tenor string, shift_bps double")
    got = sensitivities.factor_dv01(_key_rates(spark, None, d), shifts).collect()
    assert [(r.book_id, r.pc, r.n_positions) for r in got] == [(None, 1, 3)]
    assert got[0].factor_pnl == pytest.approx(-766.28)


def test_parametric_var_is_the_quadratic_form(spark):
    rng = np.random.default_rng(5)
    moves, d = rng.normal(0, 0.05, (40, 9)), rng.normal(0, 200, 9)
    day = dt.date(2024, 1, 1)
    changes = spark.createDataFrame([("A", day + dt.timedelta(i), *map(float, m)) for i, m in enumerate(moves)],
                                    "curve_id string, obs_date date, " + ", ".join(f"{c} double" for c in WIDE_COLS))
    want = 2.3263478740408408 * np.sqrt(d @ np.cov(moves.T * 100, bias=True) @ d)
    for sign in (1, -1):
        got = sensitivities.delta_normal_var(_key_rates(spark, None, sign * d), changes).collect()
        assert [(r.book_id, r.n_dates) for r in got] == [(None, 40)] and got[0].var_99 == pytest.approx(want, rel=1e-9)


def test_every_sign_of_outside_loadings_gives_the_same_model(desk):
    want = desk.loadings.select("curve_id", "pc", "tenor", "loading")
    for turned in ("pc = 1", "pc = 2", "pc = 3", "true", "false"):
        outside = want.withColumn("loading", F.when(F.expr(turned), -F.col("loading")).otherwise(F.col("loading")))
        assert_frames_close(factors.orient_loadings(outside).drop("anchor"), want, ["curve_id", "pc", "tenor"], rtol=0, atol=0)


def test_explained_shares(spark):
    rows = [(1, 1, "1-sigma", -1710.648364, -1712.511147, 1.864412, -0.001629), (2, 1, "1-sigma", 0.001, 5.0, 0.0, -4.999)]
    book = spark.createDataFrame(rows, "book_id bigint, pc int, shock_type string, total_pnl double, duration_pnl double, "
                                       "convexity_pnl double, residual_pnl double")
    a, b = scenarios.scenario_pnl_explain(book).orderBy("book_id").collect()
    assert (a.duration_share, a.convexity_share) == (pytest.approx(1.001089, abs=1e-6), pytest.approx(-0.00109, abs=1e-6))
    assert not a.large_residual and b.large_residual and b.duration_share is None


def test_a_stress_window_over_all_history_is_historical_var(spark, odd_dir):
    whole = scenario_jobs.stressed_historical_var(spark, odd_dir, "1900-01-01", "2100-01-01").where("book_id is not null")
    want = scenario_jobs.historical_var(spark, odd_dir).where("book_id is not null")
    assert_frames_close(whole, want, ["book_id", "curve_id"], rtol=1e-7, atol=0.01)

"""Month-end restatements and the comovement of curves against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curvewise.functions import utc_date
from curvewise.grid import TENORS
from curvewise.operators import comovement, curves, restatements
from curvewise.plans import curve_jobs, factor_jobs
from curvewise.plans.stages import DeskStages
from tests.helpers import raw_quotes


def clean_rows(raw) -> dict:
    """Clean yields by (curve, date, tenor)."""
    return {(r.curve_id, r.obs_date, r.tenor): r.yield_pct for r in curves.clean_long(curves.clean_wide(curves.align_raw_quotes(raw))).collect()}


def restated_one_by_one(raw) -> dict:
    """Cleans the whole feed anew for each month."""
    final, want = clean_rows(raw), {}
    for month in {d.replace(day=1) for _, d, _ in final}:
        following = (month + dt.timedelta(32)).replace(day=1)
        known = clean_rows(raw.where(utc_date(F.col("loaded_at")) < F.lit(following)))
        for curve in {c for c, d, _ in final if d.replace(day=1) == month}:
            as_of = max((d for c, d, _ in known if c == curve), default=None)
            for t in TENORS if as_of else ():
                want[curve, month, t] = (as_of, known[curve, as_of, t], final.get((curve, as_of, t)))
    return want


def test_restatements_match_a_feed_cut_at_each_month(spark):
    rng = np.random.default_rng(4)
    rows = []
    for curve, days in (("A", 150), ("B", 70)):
        for i in range(0, days, 4):
            day = dt.date(2023, 11, 20) + dt.timedelta(i)
            for t in TENORS:
                late = int(rng.choice([0, 1, 40], p=[0.8, 0.1, 0.1]))
                loaded = dt.datetime.combine(day, dt.time(20)) + dt.timedelta(late)
                rows.append((curve, t, day, "." if rng.random() < 0.12 else f"{rng.normal(3, 1):.2f}", loaded))
                if rng.random() < 0.15:  # a later correction, sometimes to a missing value
                    rows.append((curve, t, day, str(rng.choice([".", "9.99"])), loaded + dt.timedelta(int(rng.integers(1, 60)))))
    # A whole history that was loaded months later, so nothing was known at first.
    rows += [("C", t, dt.date(2023, m, 15), "1.5", dt.datetime(2024, 1, 5)) for t in TENORS for m in (10, 11, 12)]
    rows += [("C", t, dt.date(2024, 1, 15), "1.6", dt.datetime(2024, 1, 16)) for t in TENORS]
    raw = raw_quotes(spark, rows + rows[:50])
    got = restatements.month_end_restatements(raw, curves.clean_wide(curves.align_raw_quotes(raw))).collect()
    found = {(r.curve_id, r.month, r.tenor): (r.as_of, r.reported_pct, r.final_pct) for r in got}
    assert len(found) == len(got) and found == restated_one_by_one(raw)
    assert any(a != b for _, a, b in found.values()) and {m for c, m, _ in found if c == "C"} == {dt.date(2024, 1, 1)}


def test_restatements_of_odd_tables(spark, odd_dir):
    got = curve_jobs.month_end_restatements(spark, odd_dir).toPandas()
    assert len(got) and not got.duplicated(["curve_id", "month", "tenor"]).any()
    latest = DeskStages.from_folder(spark, odd_dir).base.toPandas()
    assert set(got.curve_id) <= set(latest.curve_id) and got.reported_pct.notna().all()


@pytest.mark.parametrize("block_curves", [2, 100])
def test_comovement_of_every_pair(spark, block_curves):
    rng = np.random.default_rng(5)
    names, shared = ["b", "B", "a-1", "Z", "é", "flat", "short", "steady"], rng.normal(0, 2, 200)
    series = {c: shared * rng.random() + rng.normal(0, 1, 200) for c in names}
    series["Z"] = series["b"].copy()
    series["flat"][:] = 0.7
    series["steady"] = 1e3 + 1e-3 * series["B"]
    for c in ("b", "a-1", "é"):
        series[c][rng.random(200) < 0.3] = np.nan
    series["short"][59:] = np.nan
    frame = pd.DataFrame(series)
    rows = [(c, dt.date(2024, 1, 1) + dt.timedelta(i), float(v)) for c in names for i, v in frame[c].items() if not np.isnan(v)]
    scores = spark.createDataFrame(rows, "curve_id string, obs_date date, score double")
    got = {(r.curve_a, r.curve_b): (r.n_dates, r.level_corr) for r in comovement.curve_comovement(scores, len(names), block_curves=block_curves).collect()}
    want = {}
    for a in names:
        for b in names:
            both = frame[[a, b]].dropna() if a < b else []
            if len(both) >= 60:
                fixed = "flat" in (a, b)
                want[a, b] = (len(both), None if fixed else pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-9))
    assert got == want and got["Z", "b"][1] == pytest.approx(1) and ("B", "b") in got


def test_comovement_of_odd_tables(spark, odd_dir):
    scored = DeskStages.from_folder(spark, odd_dir).scored.select("curve_id", "obs_date", "score_1").toPandas()
    wide = scored.pivot(index="obs_date", columns="curve_id", values="score_1")
    got = factor_jobs.curve_comovement(spark, odd_dir).collect()
    pairs = {(a, b): int((wide[a].notna() & wide[b].notna()).sum()) for a in wide for b in wide if a < b}
    assert {(r.curve_a, r.curve_b): r.n_dates for r in got} == {k: n for k, n in pairs.items() if n >= 60}
    for r in got:
        assert r.level_corr is None or r.level_corr == pytest.approx(wide[r.curve_a].corr(wide[r.curve_b]), abs=1e-9)

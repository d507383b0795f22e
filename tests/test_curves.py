import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curvewise.grid import TENORS, WIDE_COLS
from curvewise.operators import curves
from curvewise.sources.quotes import load_quotes
from curvewise.sources.tables import InputTables
from tests.helpers import raw_quotes

D0 = dt.date(2024, 1, 1)
LOAD = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _feed(spark, table):
    """Raw lines from {tenor: [values per day]} with None meaning no line at all."""
    rows = []
    for tenor, values in table.items():
        for i, v in enumerate(values):
            if v is not None:
                rows.append(("C1", tenor, D0 + dt.timedelta(days=i), v, LOAD))
    return raw_quotes(spark, rows)


def _full(n, value="4.00"):
    return [value] * n


def _clean(spark, table):
    panel = curves.align_raw_quotes(_feed(spark, table))
    return {r.obs_date: r for r in curves.clean_wide(panel).collect()}


def test_gap_of_four_fills_three_rows_and_drops_the_fourth(spark):
    table = {t: _full(6) for t in TENORS}
    table["1M"] = ["1", ".", ".", ".", ".", "2"]
    got = _clean(spark, table)
    assert [d.day for d in sorted(got)] == [1, 2, 3, 4, 6]
    assert [got[D0 + dt.timedelta(days=i)].y_1m for i in (0, 1, 2, 3, 5)] == [1.0, 1.0, 1.0, 1.0, 2.0]


def test_missing_value_on_first_date_drops_that_date(spark):
    table = {t: _full(3) for t in TENORS}
    table["30Y"] = [".", "4.5", "4.6"]
    got = _clean(spark, table)
    assert sorted(got) == [D0 + dt.timedelta(days=1), D0 + dt.timedelta(days=2)]


def test_sparse_dates_neither_fill_nor_count_toward_the_limit(spark):
    table = {t: _full(6) for t in TENORS}
    # Day 2 has only six tenors quoted: it is sparse and dropped before the fill.
    for t in ("1M", "3M", "6M"):
        table[t][1] = "."
    # 3M is then missing on days 3 to 5: three dense rows after day 1.
    table["3M"] = ["3.1", ".", ".", ".", ".", "3.2"]
    got = _clean(spark, table)
    assert D0 + dt.timedelta(days=1) not in got
    assert [got[D0 + dt.timedelta(days=i)].y_3m for i in (2, 3, 4)] == [3.1, 3.1, 3.1]


def test_seven_tenors_are_dense_and_six_are_sparse(spark):
    table = {t: _full(2) for t in TENORS}
    table["1M"] = [".", "."]
    table["3M"] = [".", "."]
    table["6M"] = ["4.0", "."]
    panel = curves.align_raw_quotes(_feed(spark, table))
    kept = [r.obs_date for r in curves.drop_sparse_dates(panel).collect()]
    assert kept == [D0]


def test_latest_load_wins_and_a_later_dot_removes_a_value(spark):
    t0 = dt.datetime(2024, 1, 2, 9, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 1, 3, 9, tzinfo=dt.timezone.utc)
    rows = [
        ("C1", "1M", D0, "4.00", t0), ("C1", "1M", D0, "4.00", t0),  # exact repeat
        ("C1", "1M", D0, " 4.10", t1),                                # correction
        ("C1", "3M", D0, "4.20", t0), ("C1", "3M", D0, ".", t1),      # later dot wins
        ("C1", "7Y", D0, "5.00", t0),                                  # off-grid tenor
    ]
    got = {(r.tenor): (r.yield_pct, r.loaded_at) for r in load_quotes(raw_quotes(spark, rows)).collect()}
    assert set(got) == {"1M", "3M"}
    assert got["1M"][0] == 4.10 and got["3M"][0] is None


def test_junk_in_a_losing_line_does_not_fail(spark):
    t0 = dt.datetime(2024, 1, 2, 9, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 1, 3, 9, tzinfo=dt.timezone.utc)
    # Deliberately corrupted text, made up for the test.
    rows = [("C1", "1M", D0, "n/a", t0), ("C1", "1M", D0, "4.1", t1)]
    assert [r.yield_pct for r in load_quotes(raw_quotes(spark, rows)).collect()] == [4.1]
    panel = curves.align_raw_quotes(raw_quotes(spark, rows))
    assert panel.first().y_1m == 4.1


def _pandas_clean(quotes: pd.DataFrame) -> pd.DataFrame:
    """Independent cleaning with pandas: pivot, drop sparse, ffill(limit=3), dropna."""
    out = []
    for cid, g in quotes.groupby("curve_id"):
        wide = g.pivot(index="obs_date", columns="tenor", values="yield_pct").reindex(columns=list(TENORS)).sort_index()
        dense = wide[wide.notna().sum(axis=1) >= 7]
        filled = dense.ffill(limit=3).dropna()
        filled.columns = list(WIDE_COLS)
        filled = filled.reset_index()
        filled.insert(0, "curve_id", cid)
        out.append(filled)
    return pd.concat(out, ignore_index=True)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cleaning_matches_pandas(spark, data_root, folder):
    tables = InputTables(spark, f"{data_root}/{folder}")
    raw = tables.rate_quotes()
    quotes = load_quotes(raw).toPandas()
    expected = _pandas_clean(quotes).sort_values(["curve_id", "obs_date"]).reset_index(drop=True)
    got = curves.clean_wide(curves.align_raw_quotes(raw)).toPandas().sort_values(["curve_id", "obs_date"]).reset_index(drop=True)
    assert len(got) == len(expected) > 0
    assert (got.obs_date.values == expected.obs_date.values).all()
    np.testing.assert_array_equal(got[list(WIDE_COLS)].to_numpy(), expected[list(WIDE_COLS)].to_numpy())


def test_fused_alignment_equals_alignment_of_typed_quotes(spark, odd_dir):
    raw = InputTables(spark, odd_dir).rate_quotes()
    a = curves.align_raw_quotes(raw)
    b = curves.align_tenors(load_quotes(raw))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_changes_and_head_tail(spark):
    table = {t: ["4.0", "4.1", "4.3", "4.6", "5.0"] for t in TENORS}
    clean = curves.clean_wide(curves.align_raw_quotes(_feed(spark, table)))
    changes = sorted(curves.daily_changes_wide(clean).collect(), key=lambda r: r.obs_date)
    assert len(changes) == 4
    assert [round(r.y_10y, 12) for r in changes] == [0.1, 0.2, 0.3, 0.4]
    sides = curves.history_head_tail(clean).groupBy("side").count().collect()
    assert {r.side: r["count"] for r in sides} == {"head": 3, "tail": 3}
    latest = curves.latest_wide(clean).first()
    assert latest.as_of == D0 + dt.timedelta(days=4) and latest.y_1m == 5.0


def test_curve_as_of_takes_the_latest_date_not_after(spark):
    table = {t: ["4.0", "4.1", "4.3"] for t in TENORS}
    clean = curves.clean_wide(curves.align_raw_quotes(_feed(spark, table)))
    got = curves.curve_as_of_wide(clean, D0 + dt.timedelta(days=1)).first()
    assert got.as_of == D0 + dt.timedelta(days=1) and got.y_2y == 4.1
    assert curves.curve_as_of_wide(clean, D0 - dt.timedelta(days=1)).count() == 0


def test_cleaning_flags_add_up(spark, odd_dir):
    panel = curves.align_raw_quotes(InputTables(spark, odd_dir).rate_quotes())
    flags = curves.cleaning_flags(panel)
    assert flags.count() == panel.count()
    kept = flags.where(F.col("stage") == "kept").count()
    assert kept == curves.clean_wide(panel).count()

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from curvewise.functions.parsing import QUOTE_NUMBER_PATTERN
from curvewise.operators import curves, reports
from curvewise.sources.positions import current_positions
from curvewise.sources.quotes import load_quotes
from curvewise.sources.tables import InputTables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return InputTables(spark, f"{data_root}/odd")


def _parse(text):
    t = text.strip()
    if t in (".", ""):
        return None
    import re

    assert re.match(QUOTE_NUMBER_PATTERN, t)
    return float(t)


def test_quote_quality_matches_pandas(spark, odd):
    raw = odd.rate_quotes()
    got = reports.quote_quality_report(raw).toPandas().set_index(["curve_id", "tenor"]).sort_index()
    df = raw.toPandas()
    df["v"] = df.raw_value.map(_parse)
    # toPandas renders instants as naive wall-clock times of the session zone.
    zone = spark.conf.get("spark.sql.session.timeZone")
    df["load_day"] = df.loaded_at.dt.tz_localize(zone).dt.tz_convert("UTC").dt.date
    rows = []
    for (cid, tenor), g in df.groupby(["curve_id", "tenor"]):
        per_date = g.groupby("obs_date")
        corrected = sum(1 for _, d in per_date if d.v.fillna(-1e300).nunique() >= 2)
        latest_null = sum(1 for _, d in per_date if pd.isna(d.sort_values("loaded_at").v.iloc[-1]))
        lag = max((r.load_day - r.obs_date).days for r in g.itertuples())
        rows.append((cid, tenor, len(g), len(g.drop_duplicates()), g.obs_date.nunique(), corrected, latest_null, lag))
    want = pd.DataFrame(rows, columns=["curve_id", "tenor", "n_rows", "n_distinct_rows", "n_dates",
                                       "n_corrected_dates", "n_missing", "max_lag_days"]).set_index(["curve_id", "tenor"])
    pd.testing.assert_frame_equal(got[want.columns].astype("int64"), want.astype("int64"))


def test_quote_quality_bounds_the_lines_of_a_task(odd, monkeypatch):
    monkeypatch.setattr(reports, "LINES_PER_TASK", 100)
    raw = odd.rate_quotes()
    plan = reports.quote_quality_report(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert f"], {-(-raw.count() // 100)}\n" in plan


def test_profiles_add_up(spark, odd):
    raw = odd.rate_quotes()
    quotes = load_quotes(raw)
    panel = curves.align_raw_quotes(raw)
    clean = curves.clean_wide(panel)
    audit = reports.cleaning_audit(curves.cleaning_flags(panel)).toPandas().set_index("curve_id").sort_index()
    assert (audit.aligned_dates == audit.dropped_sparse + audit.dropped_after_fill + audit.kept).all()
    prof = reports.panel_profile(quotes, panel, clean).toPandas().set_index("curve_id").sort_index()
    assert (prof.raw_dates == audit.aligned_dates).all() and (prof.clean_dates == audit.kept).all()
    assert (prof.n_tenors == 9).all()
    series = reports.series_profile(quotes).toPandas()
    assert series.n_rows.sum() == quotes.count()
    assert series.n_missing.sum() == quotes.where(F.col("yield_pct").isNull()).count()


def test_events_in_range_include_both_ends(spark):
    clean = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1)), ("A", dt.date(2020, 12, 31)), ("B", dt.date(2021, 6, 1))],
        "curve_id string, obs_date date",
    )
    events = spark.createDataFrame(
        [(1, "start", dt.date(2020, 1, 1)), (2, "mid", dt.date(2020, 6, 6)), (3, "same day", dt.date(2020, 6, 6)),
         (4, "end", dt.date(2020, 12, 31)), (5, "outside", dt.date(2019, 1, 1)), (6, "b", dt.date(2021, 6, 1))],
        "event_id bigint, label string, event_date date",
    )
    want = [("A", 1), ("A", 2), ("A", 3), ("A", 4), ("B", 6)]
    got = sorted((r.curve_id, r.event_id) for r in reports.events_in_range(clean, events).collect())
    assert got == want


def test_orphan_references(spark, odd):
    current = current_positions(odd.positions())
    got = reports.orphan_references(current, odd.books(), odd.curves()).toPandas()
    cur = current.toPandas()
    books = set(odd.books().toPandas().book_id)
    crv = set(odd.curves().toPandas().curve_id)
    book_ok = cur.book_id.map(lambda b: (not pd.isna(b)) and b in books)
    curve_ok = cur.curve_id.map(lambda c: c in crv)
    want = cur[~book_ok | ~curve_ok]
    assert set(got.position_id) == set(want.position_id)
    assert got.book_ok.sum() == book_ok[~book_ok | ~curve_ok].sum()


def test_current_positions_keep_the_latest_version(spark, odd):
    pos = odd.positions().toPandas()
    got = current_positions(odd.positions()).toPandas().set_index("position_id").sort_index()
    want = pos.sort_values("updated_at").groupby("position_id").tail(1).set_index("position_id").sort_index()
    assert len(got) == pos.position_id.nunique()
    assert (got.updated_at.values == want.updated_at.values).all()
    pd.testing.assert_series_equal(got.notional, want.notional, check_names=False)

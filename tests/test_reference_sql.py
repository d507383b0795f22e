"""Each job against its independent DuckDB statement, at two table folders."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from curvewise.plans import book_jobs, curve_jobs, factor_jobs
from curvewise.plans.reference_sql import SQL_BY_QUERY

TABLES = ("rate_quotes", "tenor_grid", "positions", "books", "curves", "market_events")

JOBS = {
    "load_quotes": (curve_jobs.load_quotes, ("curve_id", "obs_date", "tenor")),
    "parse_quote_values": (curve_jobs.parse_quote_values, None),
    "align_tenors": (curve_jobs.align_tenors, ("curve_id", "obs_date")),
    "drop_sparse_dates": (curve_jobs.drop_sparse_dates, ("curve_id", "obs_date")),
    "forward_fill": (curve_jobs.forward_fill, ("curve_id", "obs_date")),
    "drop_incomplete_dates": (curve_jobs.drop_incomplete_dates, ("curve_id", "obs_date")),
    "clean_curves": (curve_jobs.clean_curves, ("curve_id", "obs_date", "tenor")),
    "wide_clean_history": (curve_jobs.wide_clean_history, ("curve_id", "obs_date")),
    "latest_curve": (curve_jobs.latest_curve, ("curve_id", "tenor")),
    "curve_as_of": (curve_jobs.curve_as_of, ("curve_id", "tenor")),
    "tenor_history": (curve_jobs.tenor_history, ("curve_id", "obs_date", "tenor")),
    "history_head_tail": (curve_jobs.history_head_tail, ("curve_id", "obs_date", "side")),
    "daily_changes": (curve_jobs.daily_changes, ("curve_id", "obs_date", "tenor")),
    "standardize_changes": (factor_jobs.standardize_changes, ("curve_id", "obs_date", "tenor")),
    "series_profile": (curve_jobs.series_profile, ("curve_id", "tenor")),
    "panel_profile": (curve_jobs.panel_profile, ("curve_id",)),
    "cleaning_audit": (curve_jobs.cleaning_audit, ("curve_id",)),
    "quote_quality_report": (curve_jobs.quote_quality_report, ("curve_id", "tenor")),
    "events_in_range": (curve_jobs.events_in_range, ("curve_id", "event_id")),
    "event_day_moves": (curve_jobs.event_day_moves, ("curve_id", "event_id", "tenor")),
    "current_positions": (book_jobs.current_positions, ("position_id",)),
    "validate_positions": (book_jobs.validate_positions, ("position_id",)),
    "orphan_references": (book_jobs.orphan_references, ("position_id",)),
    "interpolate_yields": (book_jobs.interpolate_yields, ("position_id",)),
    "price_bonds": (book_jobs.price_bonds, ("position_id",)),
    "value_swaps": (book_jobs.value_swaps, ("position_id",)),
    "price_book": (book_jobs.price_book, ("position_id",)),
    "position_duration": (book_jobs.position_duration, ("position_id",)),
    "position_convexity": (book_jobs.position_convexity, ("position_id",)),
    "position_dv01": (book_jobs.position_dv01, ("position_id",)),
    "portfolio_dv01": (book_jobs.portfolio_dv01, ("book_id",)),
    "top_dv01_positions": (book_jobs.top_dv01_positions, ("book_id", "rank_in_book")),
    "dv01_by_tenor_bucket": (book_jobs.dv01_by_tenor_bucket, ("book_id", "curve_id", "bucket")),
    "key_rate_dv01": (book_jobs.key_rate_dv01, ("position_id", "tenor")),
    "book_key_rate_dv01": (book_jobs.book_key_rate_dv01, ("book_id", "curve_id", "tenor")),
    "book_dv01_history": (book_jobs.book_dv01_history, ("book_id", "curve_id", "obs_date")),
}


def _duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, zone: str) -> pd.DataFrame:
    """Dates and instants as UTC epoch nanoseconds, arrays as tuples.

    ``zone`` is the wall-clock zone of naive timestamps (Spark renders
    instants in its session zone; dates are naive calendar days in both).
    """
    out = df.copy()
    for c in out.columns:
        col = out[c]
        first = col.dropna().iloc[0] if col.notna().any() else None
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is None:
                col = col.dt.tz_localize(zone)
            out[c] = col.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[ns]").astype("int64")
        elif isinstance(first, (list, np.ndarray)):
            out[c] = col.map(lambda v: tuple(v) if v is not None else None)
        elif isinstance(first, dt.date):
            out[c] = pd.to_datetime(col).astype("datetime64[ns]").astype("int64")
    return out


def _compare(got: pd.DataFrame, want: pd.DataFrame, key) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    if key is None:
        key = list(want.columns)
    for k in key:
        if pd.api.types.is_float_dtype(want[k]) or pd.api.types.is_float_dtype(got[k]):
            got[k] = got[k].astype("float64")
            want[k] = want[k].astype("float64")
    sort = list(key)
    g = got.sort_values(sort, na_position="first").reset_index(drop=True)
    w = want.sort_values(sort, na_position="first").reset_index(drop=True)
    for c in want.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(b) or pd.api.types.is_float_dtype(a):
            np.testing.assert_allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-6, err_msg=c)
        else:
            na = a.isna() & b.isna()
            assert ((a == b) | na).all(), c


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, key = JOBS[name]
    path = f"{data_root}/{folder}"
    zone = spark.conf.get("spark.sql.session.timeZone")
    got = _normalise(job(spark, path).toPandas(), zone)
    want = _normalise(_duck(path, SQL_BY_QUERY[name]), "UTC")
    _compare(got, want, key)

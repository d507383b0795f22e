"""Small builders of test DataFrames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from curvewise import schemas
from curvewise.grid import WIDE_COLS

# A sample base curve in percent, 1M to 30Y.
SAMPLE_CURVE_PCT = (3.72, 3.69, 3.61, 3.51, 3.48, 3.65, 4.08, 4.66, 4.72)


def wide_curve(spark: SparkSession, curve_id: str, yields, as_of: dt.date = dt.date(2024, 1, 2)) -> DataFrame:
    row = (curve_id, as_of, *[float(y) for y in yields])
    return spark.createDataFrame([row], "curve_id string, as_of date, " + ", ".join(f"{c} double" for c in WIDE_COLS))


def positions(spark: SparkSession, rows) -> DataFrame:
    """Valid-position rows: (position_id, book_id, curve_id, type, maturity, coupon, ppy, notional)."""
    return spark.createDataFrame(
        rows,
        "position_id bigint, book_id bigint, curve_id string, type string, maturity_years double, "
        "coupon_rate double, payments_per_year int, notional double",
    )


def raw_quotes(spark: SparkSession, rows) -> DataFrame:
    """Raw feed rows: (curve_id, tenor, obs_date, raw_value, loaded_at)."""
    full = [(c, t, d, v, f"feed/{c}/{t}.csv", ts) for c, t, d, v, ts in rows]
    return spark.createDataFrame(full, schemas.RATE_QUOTES)


def assert_frames_close(got: DataFrame, want: DataFrame, key, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same keys, and every numeric column equal within tolerance (others exactly)."""
    import numpy as np

    g = got.toPandas().set_index(list(key)).sort_index()
    w = want.toPandas().set_index(list(key)).sort_index()
    assert len(g) == len(w), (len(g), len(w))
    assert g.index.equals(w.index)
    for col in w.columns:
        if np.issubdtype(w[col].dtype, np.floating):
            np.testing.assert_allclose(g[col].to_numpy(float), w[col].to_numpy(float), rtol=rtol, atol=atol, err_msg=col)
        else:
            assert (g[col].values == w[col].values).all(), col

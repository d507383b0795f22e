"""Month-end curves as they were known when the month closed, beside what later loads made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.functions import utc_date
from curvewise.functions.parsing import reject_junk
from curvewise.grid import FILL_LIMIT_ROWS, MIN_QUOTED_TENORS, TENORS, WIDE_COLS
from curvewise.operators.curves import to_long
from curvewise.sources.quotes import QUOTE_KEY, parsed_lines


def _month_number(date):
    return F.year(date) * 12 + F.month(date) - 1


def _month_end_kernel(tenors: tuple[str, ...], columns: tuple[str, ...], min_quoted: int, fill_limit: int):
    """The last clean date of one curve at each month's close, from its quotes in order of the month they were loaded.

    A closure over plain values, so Python workers need not import this package.
    """

    def kernel(lines):
        import numpy as np
        import pandas as pd

        lines = lines.sort_values("_loaded")
        days, row = np.unique(lines["obs_date"].to_numpy(dtype="datetime64[D]"), return_inverse=True)
        column = lines["tenor"].map({t: i for i, t in enumerate(tenors)}).to_numpy()
        value, loaded = lines["_value"].to_numpy(dtype=float), lines["_loaded"].to_numpy()
        panel, found, start = np.full((len(days), len(tenors)), np.nan), [], 0
        last_month = int(days[-1].astype("datetime64[M]").astype(int)) + 1970 * 12
        for month in range(int(loaded[0]), last_month + 1):
            end = int(np.searchsorted(loaded, month, side="right"))
            panel[row[start:end], column[start:end]] = value[start:end]
            start = end
            dense = np.flatnonzero((~np.isnan(panel)).sum(axis=1) >= min_quoted)
            for i in range(len(dense) - 1, -1, -1):
                filled = panel[dense[i]].copy()
                for j in dense[max(0, i - fill_limit) : i][::-1]:
                    filled = np.where(np.isnan(filled), panel[j], filled)
                if not np.isnan(filled).any():
                    found.append((month, days[dense[i]].item(), *filled))
                    break
        out = pd.DataFrame(found, columns=["_month", "as_of", *columns])
        out.insert(0, "curve_id", lines["curve_id"].iloc[0])
        return out

    return kernel


def month_end_restatements(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """(curve_id, month, tenor, as_of, reported_pct, final_pct) for each month in which a curve has a clean date.

    The reported curve is the last clean one that the quotes loaded by the end of the month (UTC) give; ``final_pct`` is
    NULL where its date is no longer clean. Of each quote only the last load of a month is kept before a curve's quotes
    meet in one task, so a task holds a curve's dates, however often they were delivered. It goes through the months
    once, adding what each one loaded.
    """
    loads = parsed_lines(raw).groupBy(*QUOTE_KEY, _month_number(utc_date(F.col("loaded_at"))).alias("_loaded")).agg(
        F.max_by("_value", "loaded_at").alias("_value"), F.max_by("_junk", "loaded_at").alias("_junk")
    )
    lines = loads.select(*QUOTE_KEY, "_loaded", reject_junk(F.col("_value"), F.col("_junk")).alias("_value"))
    kernel = _month_end_kernel(TENORS, WIDE_COLS, MIN_QUOTED_TENORS, FILL_LIMIT_ROWS)
    schema = "curve_id string, _month int, as_of date, " + ", ".join(f"{c} double" for c in WIDE_COLS)
    reported = lines.groupBy("curve_id").applyInPandas(kernel, schema)
    months = clean.select("curve_id", F.trunc("obs_date", "month").alias("month")).distinct().withColumn("_month", _month_number(F.col("month")))
    rows = to_long(reported.join(months, ["curve_id", "_month"]), ("curve_id", "month", "as_of"), "reported_pct")
    final = to_long(clean, ("curve_id", F.col("obs_date").alias("as_of")), "final_pct")
    return rows.join(final, ["curve_id", "as_of", "tenor"], "left").select("curve_id", "month", "tenor", "as_of", "reported_pct", "final_pct")

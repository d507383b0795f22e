"""What a curve's yields imply: discount factors, zero rates and a smooth shape."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.grid import TENOR_YEARS, WIDE_COLS

# Half-years covered by the discount factors: to the end of the grid.
HALF_YEARS = 60
# Decay of the slope and curvature terms of a fitted curve, per year; it puts the hump at about 2.5 years.
DECAY = 0.7308


def _yield_at(years: float) -> Column:
    """The decimal yield at a fixed maturity on the grid, linear between its neighbours."""
    i = max(0, min(int(np.searchsorted(TENOR_YEARS, years, side="right")) - 1, len(TENOR_YEARS) - 2))
    share = (years - TENOR_YEARS[i]) / (TENOR_YEARS[i + 1] - TENOR_YEARS[i])
    return (F.col(WIDE_COLS[i]) * (1 - share) + F.col(WIDE_COLS[i + 1]) * share) / 100


def zero_curves(clean: DataFrame) -> DataFrame:
    """(curve_id, obs_date, months, discount_factor, zero_rate) for every half-year of every clean date.

    Yields are par yields with two payments a year. A par bond of k half-years is worth its face, so the sum ``S`` of
    the first k discount factors follows from the sum before: ``S_k = (S_(k-1) + 1) / (1 + c_k / 2)``, and the k-th
    factor is their difference. The zero rate is continuously compounded, NULL where the factor is not above 0.
    """
    halves = F.array(*[_yield_at(k / 2) / 2 for k in range(1, HALF_YEARS + 1)])
    sums = F.aggregate(
        halves, F.array(F.lit(0.0)), lambda found, half: F.concat(found, F.array((F.element_at(found, -1) + 1) / (1 + half)))
    )
    rows = clean.select("curve_id", "obs_date", sums.alias("_s")).select(
        "curve_id", "obs_date", "_s", F.explode(F.sequence(F.lit(1), F.lit(HALF_YEARS))).alias("_k")
    )
    factor = F.col("_s")[F.col("_k")] - F.col("_s")[F.col("_k") - 1]
    return rows.select("curve_id", "obs_date", (F.col("_k") * 6).alias("months"), factor.alias("discount_factor")).withColumn(
        "zero_rate", F.when(F.col("discount_factor") > 0, -F.ln("discount_factor") * 12 / F.col("months"))
    )


def curve_shape_fit(clean: DataFrame, decay: float = DECAY) -> DataFrame:
    """(curve_id, obs_date, level, slope, curvature, rmse_bps): the Nelson-Siegel curve nearest to each clean date.

    With a fixed decay the least-squares fit is linear in the yields, with the same weights for every date, so each
    coefficient is one weighted sum of the nine yields.
    """
    t = decay * np.array(TENOR_YEARS)
    slope = (1 - np.exp(-t)) / t
    shapes = np.column_stack([np.ones_like(t), slope, slope - np.exp(-t)])
    names = ("level", "slope", "curvature")

    def total(weights: np.ndarray, columns: tuple[str, ...]) -> Column:
        return sum((F.col(c) * float(w) for w, c in zip(weights, columns)), F.lit(0.0))

    fitted = clean.select("*", *[total(w, WIDE_COLS).alias(name) for w, name in zip(np.linalg.pinv(shapes), names)])
    misfits = [F.pow(F.col(c) - total(row, names), 2) for c, row in zip(WIDE_COLS, shapes)]
    return fitted.select("curve_id", "obs_date", *names, (100 * F.sqrt(sum(misfits, F.lit(0.0)) / len(WIDE_COLS))).alias("rmse_bps"))

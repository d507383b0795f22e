"""Linear interpolation on a fixed set of knots, as one CASE expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def interpolate_rate(maturity: Column, rates: Sequence[Column], years: Sequence[float]) -> Column:
    """Rate at ``maturity``: linear in years between the two surrounding knots.

    ``years`` must be increasing. Maturities at or below the first knot take
    its rate and those at or above the last knot take the last rate (flat
    extrapolation). A maturity that sits on a knot returns that knot's rate
    exactly. Unrolling the knots keeps the expression code-generated, unlike a
    higher-order function over an array.
    """
    if len(rates) != len(years) or len(years) < 2:
        raise ValueError("need matching rates and years, at least two knots")
    expr = F.when(maturity <= F.lit(years[0]), rates[0])
    for j in range(len(years) - 1):
        slope = (rates[j + 1] - rates[j]) / F.lit(years[j + 1] - years[j])
        expr = expr.when(maturity < F.lit(years[j + 1]), slope * (maturity - F.lit(years[j])) + rates[j])
    return expr.otherwise(rates[-1])

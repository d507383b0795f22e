"""Fixed-coupon bond arithmetic as Spark column expressions.

Notation: face ``N``, coupon rate ``c`` (decimal), yield ``y`` (decimal),
``m`` payments per year and ``n`` whole coupon periods. Periods are truncated:
there is no stub period, accrual or day count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvewise.grid import BUMP

# Below this n r the duration sum uses its power series, with so many terms; both forms are then right to 1e-12.
SERIES_BELOW = 1e-2
SERIES_TERMS = 6


def coupon_periods(maturity_years: Column, payments_per_year: Column) -> Column:
    """Whole coupon periods to maturity, ``floor(T * m)``."""
    return F.floor(maturity_years * payments_per_year).cast("int")


def bond_price(face: Column, coupon_rate: Column, ytm: Column, periods: Column, payments_per_year: Column) -> Column:
    """Discounted value of the coupons and the face.

    ``C (1 - (1 + r)^-n) / r + N / (1 + r)^n`` with ``C = N c / m`` and
    ``r = y / m``; ``N`` when ``n = 0`` and ``C n + N`` when ``r = 0``. When
    the coupon equals the yield the formula is exactly ``N`` (a par bond), and
    ``N`` is returned as such rather than with rounding noise.
    """
    coupon = face * coupon_rate / payments_per_year
    r = ytm / payments_per_year
    return (
        F.when((periods == 0) | (coupon_rate == ytm), face)
        .when(r == 0, coupon * periods + face)
        .otherwise(coupon * (1 - F.pow(1 + r, -periods)) / r + face / F.pow(1 + r, periods))
    )


def _no_risk(face: Column, periods: Column) -> Column:
    return (periods == 0) | (face == 0)


def bond_dv01(face: Column, coupon_rate: Column, ytm: Column, periods: Column, payments_per_year: Column) -> Column:
    """Unsigned value change for a one basis point rise in yield."""
    p0 = bond_price(face, coupon_rate, ytm, periods, payments_per_year)
    p_up = bond_price(face, coupon_rate, ytm + F.lit(BUMP), periods, payments_per_year)
    return F.when(_no_risk(face, periods), F.lit(0.0)).otherwise(F.abs(p_up - p0))


def bond_convexity(face: Column, coupon_rate: Column, ytm: Column, periods: Column, payments_per_year: Column) -> Column:
    """Central finite-difference convexity ``(P+ + P- - 2 P) / (P h^2)``."""
    p0 = bond_price(face, coupon_rate, ytm, periods, payments_per_year)
    p_up = bond_price(face, coupon_rate, ytm + F.lit(BUMP), periods, payments_per_year)
    p_down = bond_price(face, coupon_rate, ytm - F.lit(BUMP), periods, payments_per_year)
    return F.when(_no_risk(face, periods), F.lit(0.0)).otherwise(
        (p_up + p_down - 2 * p0) / (p0 * F.lit(BUMP**2))
    )


def bond_modified_duration(
    face: Column, coupon_rate: Column, ytm: Column, periods: Column, payments_per_year: Column
) -> Column:
    """Macaulay duration over ``1 + r``: ``sum_t (t / m) CF_t / (1 + r)^t / (P (1 + r))``."""
    coupon = face * coupon_rate / payments_per_year
    r = ytm / payments_per_year
    price = bond_price(face, coupon_rate, ytm, periods, payments_per_year)
    weighted = coupon * _weighted_discounts(r, periods) + periods * face * F.pow(1 + r, -periods)
    return F.when(_no_risk(face, periods), F.lit(0.0)).otherwise(weighted / (payments_per_year * price * (1 + r)))


def _weighted_discounts(r: Column, periods: Column) -> Column:
    """``sum_t t / (1 + r)^t`` over ``t = 1..n``, in compiled column arithmetic for any yield.

    ``((1 + r) A - n v) / r`` with the annuity ``A`` loses digits as ``n r`` nears 0, so there the sum's power
    series in ``r`` is used; its ``k``-th coefficient is ``(-1)^k C(n+k, k+1) ((k+1) n + 1) / (k + 2)``.
    """
    n = periods.cast("double")
    log_v = -n * F.log1p(r)
    closed = ((1 + r) * -F.expm1(log_v) / r - n * F.exp(log_v)) / r
    series, binomial, power = F.lit(0.0), n, F.lit(1.0)
    for k in range(SERIES_TERMS):
        series = series + power * binomial * ((k + 1) * n + 1) / (k + 2)
        binomial = binomial * (n + k + 1) / (k + 2)
        power = power * -r
    return F.when(F.abs(n * r) < SERIES_BELOW, series).otherwise(closed)


def annuity_and_discount(ytm: Column, periods: Column, payments_per_year: Column) -> tuple[Column, Column]:
    """Annuity ``A`` and discount factor ``V`` with ``P = (N c / m) A + N V``.

    ``V = (1 + r)^-n`` and ``A = (1 - V) / r`` (``n`` when ``r = 0``); with
    ``n = 0``, ``A = 0`` and ``V = 1``. Both depend only on the yield, the
    periods and the frequency, so they can be evaluated once for many
    positions whose face amounts are summed.
    """
    r = ytm / payments_per_year
    v = F.when(periods == 0, F.lit(1.0)).otherwise(F.pow(1 + r, -periods))
    a = F.when(periods == 0, F.lit(0.0)).when(r == 0, periods.cast("double")).otherwise((1 - v) / r)
    return a, v

"""What the book pays and earns over time: carry of the year ahead, due payments, and values payment by payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvewise.functions import annuity_and_discount, coupon_periods, interpolate_rate
from curvewise.grid import TENOR_YEARS, WIDE_COLS, wide_col
from curvewise.operators.joins import join_small_side
from curvewise.operators.term_structure import HALF_YEARS, zero_curves

CELL = ("book_id", "curve_id", "maturity_years", "payments_per_year")
IS_BOND = "type = 'bond'"


def carry_rolldown(priced: DataFrame, base: DataFrame) -> DataFrame:
    """What each book earns on each curve in one year if the curve stays: coupons, price change and funding cost.

    A year on, a position is a year shorter and is valued at the yield that today's curve has there. Bonds are funded
    at their price and swaps at their notional, for which the floating leg stands, at the curve's one-year yield.
    Positions that share book, curve, maturity and frequency are summed first, as values are linear in face amounts.
    """
    m = F.col("payments_per_year")
    cells = priced.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("_count"), F.sum(F.col("notional") * F.col("coupon_rate") / m).alias("_coupon"), F.sum("notional").alias("_face"),
        F.sum("bond_price").alias("_price"), F.sum(F.when(F.expr(IS_BOND), F.col("bond_price")).otherwise(F.col("notional"))).alias("_funded"),
    )
    located = join_small_side(cells, base, ["curve_id"], salt_by=CELL).withColumn("_later", F.greatest(F.col("maturity_years") - 1, F.lit(0.0)))
    left = coupon_periods(F.col("_later"), m)
    annuity, discount = annuity_and_discount(interpolate_rate(F.col("_later"), [F.col(c) / 100 for c in WIDE_COLS], TENOR_YEARS), left, m)
    sums = located.groupBy("book_id", "curve_id").agg(
        F.sum("_count").alias("n_positions"),
        F.sum((coupon_periods(F.col("maturity_years"), m) - left) * F.col("_coupon")).alias("coupon_income"),
        F.sum(F.col("_coupon") * annuity + F.col("_face") * discount - F.col("_price")).alias("price_change"),
        F.sum(F.col(wide_col("1Y")) / 100 * F.col("_funded")).alias("funding_cost"),
    )
    return sums.withColumn("net_carry", F.col("coupon_income") + F.col("price_change") - F.col("funding_cost"))


def cash_flow_ladder(priced: DataFrame, curves: DataFrame) -> DataFrame:
    """Fixed payments due to each book in every future year, by currency, and their present value at each position's yield.

    Swaps pay coupons only. A bond without a whole period left pays its face in year 1. The payments of one year form
    an annuity, so each sum of like positions is expanded by years, not by payments.
    """
    m, n, r = F.col("payments_per_year"), F.col("_periods"), F.col("_r")
    cells = priced.groupBy(*CELL).agg(
        F.max("ytm").alias("_ytm"), F.sum(F.col("notional") * F.col("coupon_rate") / m).alias("_coupon"),
        F.sum(F.when(F.expr(IS_BOND), F.col("notional"))).alias("_face"),
    )
    terms = cells.withColumns({"_periods": coupon_periods(F.col("maturity_years"), m), "_r": F.col("_ytm") / m})
    paying = terms.where("_periods > 0 or _face is not null").withColumn("_last", F.greatest(F.ceil(n / m), F.lit(1)).cast("int"))
    years = join_small_side(paying, curves.select("curve_id", "currency"), ["curve_id"], "left", salt_by=CELL).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("year")
    )
    before = (F.col("year") - 1) * m
    count = F.least(F.col("year") * m, n) - before
    # expm1 and log1p keep their digits where the yield is close to 0.
    annuity = F.when(r == 0, count.cast("double")).otherwise(-F.expm1(-count * F.log1p(r)) / r) * F.pow(1 + r, -before)
    face = F.when(F.col("year") == F.col("_last"), F.coalesce("_face", F.lit(0.0))).otherwise(0.0)
    return years.groupBy("book_id", "currency", "year").agg(
        F.sum(F.col("_coupon") * count).alias("coupons"), F.sum(face).alias("principal"),
        F.sum(F.col("_coupon") * annuity + face * F.pow(1 + r, -n)).alias("present_value"),
    )


def zero_discounts(base: DataFrame, reach: DataFrame) -> DataFrame:
    """(curve_id, payments_per_year, periods, discount, annuity) on the zero rates of each curve.

    ``reach`` holds the most periods needed for each curve and frequency; ``periods`` runs from 0 to it. ``discount``
    is the worth of 1 paid with the last period and ``annuity`` that of 1 paid with each. Zero rates are linear between
    half-years and flat outside them.
    """
    rates = zero_curves(base.withColumnRenamed("as_of", "obs_date")).groupBy("curve_id").agg(
        F.array_sort(F.collect_list(F.struct("months", "zero_rate"))).getField("zero_rate").alias("_zero")
    )
    rows = reach.join(rates, "curve_id").select("curve_id", "payments_per_year", "_zero", F.explode(F.sequence(F.lit(0), F.col("periods"))).alias("periods"))
    years = F.col("periods") / F.col("payments_per_year")
    place = F.least(F.greatest(2 * years, F.lit(1.0)), F.lit(float(HALF_YEARS)))
    low = F.least(F.floor(place), F.lit(HALF_YEARS - 1)).cast("int")
    zero = F.col("_zero")[low - 1] + (place - low) * (F.col("_zero")[low] - F.col("_zero")[low - 1])
    discounts = rows.select("curve_id", "payments_per_year", "periods", F.when(F.col("periods") == 0, 1.0).otherwise(F.exp(-zero * years)).alias("discount"))
    so_far = Window.partitionBy("curve_id", "payments_per_year").orderBy("periods").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return discounts.withColumn("annuity", F.sum(F.when(F.col("periods") > 0, F.col("discount")).otherwise(0.0)).over(so_far))


def zero_curve_valuation(priced: DataFrame, base: DataFrame) -> DataFrame:
    """Each position valued payment by payment on zero rates, beside its price at one flat yield.

    Annuities are worked out once for each curve, frequency and number of periods, not for each position.
    """
    periods = coupon_periods(F.col("maturity_years"), F.col("payments_per_year"))
    book = priced.select("position_id", "curve_id", "type", "payments_per_year", periods.alias("periods"), "notional", "coupon_rate", "price")
    reach = book.groupBy("curve_id", "payments_per_year").agg(F.max("periods").alias("periods"))
    valued = join_small_side(book, zero_discounts(base, reach), ["curve_id", "payments_per_year", "periods"], salt_by=["position_id"])
    paid = F.col("notional") * F.col("coupon_rate") / F.col("payments_per_year") * F.col("annuity") + F.col("notional") * F.col("discount")
    value = F.when(F.expr(IS_BOND), paid).otherwise(paid - F.col("notional"))
    return valued.select("position_id", value.alias("curve_value"), F.col("price").alias("flat_value")).withColumn(
        "difference", F.col("curve_value") - F.col("flat_value")
    )

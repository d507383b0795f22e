"""Position checks, yield interpolation, pricing and risk of the book.

Positions are the large table, skewed by book and by curve. They are never
shuffled on ``curve_id``: the per-curve side (a wide base curve, or shocked
curves) joins through :func:`join_small_side`, broadcast behind a row count
or salted beyond it. Pricing is pure column arithmetic in whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvewise.functions import (
    annuity_and_discount,
    bond_convexity,
    bond_dv01,
    bond_modified_duration,
    bond_price,
    coupon_periods,
    interpolate_rate,
)
from curvewise.grid import (
    DEFAULT_PAYMENTS_PER_YEAR,
    TENOR_YEARS,
    TENORS,
    VALUABLE_TYPES,
    WIDE_COLS,
)
from curvewise.operators.joins import join_small_side

# Bump of one knot for key-rate risk, in percentage points (one basis point).
KEY_RATE_BUMP_PCT = 0.01

PRICED_COLUMNS = (
    "position_id", "book_id", "curve_id", "type", "maturity_years", "coupon_rate", "payments_per_year",
    "notional", "ytm", "price", "dv01", "modified_duration", "convexity",
)


def validation_reasons(has_curve: Column) -> Column:
    """Reasons a current position cannot be valued, in a fixed order."""
    return F.array_compact(
        F.array(
            F.when(~F.coalesce(F.col("type").isin(*VALUABLE_TYPES), F.lit(False)), F.lit("unknown_type")),
            F.when(F.col("maturity_years").isNull() | (F.col("maturity_years") <= 0), F.lit("bad_maturity")),
            F.when(F.col("notional").isNull(), F.lit("missing_notional")),
            F.when(~has_curve, F.lit("no_curve")),
        )
    )


def check_positions(current: DataFrame, curves_with_history: DataFrame) -> DataFrame:
    """Current positions with ``valid`` and ``reasons`` added.

    ``curves_with_history`` holds one row per curve that has a clean date.
    """
    have = curves_with_history.select("curve_id").distinct().withColumn("_has_curve", F.lit(True))
    joined = join_small_side(current, have, ["curve_id"], "left", salt_by=["position_id"])
    reasons = validation_reasons(F.coalesce(F.col("_has_curve"), F.lit(False)))
    return joined.withColumn("reasons", reasons).drop("_has_curve").withColumn("valid", F.size("reasons") == 0)


def valid_positions(checked: DataFrame) -> DataFrame:
    """The valuable positions, with a NULL frequency read as the default."""
    return checked.where("valid").drop("valid", "reasons").withColumn(
        "payments_per_year", F.coalesce(F.col("payments_per_year"), F.lit(DEFAULT_PAYMENTS_PER_YEAR))
    )


def interpolated_ytm(maturity: str = "maturity_years") -> Column:
    """Decimal yield at the maturity, read off the joined wide curve columns."""
    return interpolate_rate(F.col(maturity), [F.col(c) / 100 for c in WIDE_COLS], TENOR_YEARS)


def with_curve(positions: DataFrame, wide_curves: DataFrame) -> DataFrame:
    """Attach each position's wide curve row(s), without shuffling positions by curve."""
    return join_small_side(positions, wide_curves, ["curve_id"], "inner", salt_by=["position_id"])


def interpolate_yields(valid: DataFrame, base: DataFrame) -> DataFrame:
    """(position_id, curve_id, maturity_years, ytm) on each position's base curve."""
    return with_curve(valid, base).select("position_id", "curve_id", "maturity_years", interpolated_ytm().alias("ytm"))


def _value(price_col: Column) -> Column:
    """Book value from the bond price: swaps subtract their notional."""
    return F.when(F.col("type") == "swap", price_col - F.col("notional")).otherwise(price_col)


def price_positions(valid: DataFrame, base: DataFrame, with_duration: bool = True) -> DataFrame:
    """The priced book on each curve's base curve.

    ``coupon_rate`` becomes the effective coupon (the position's own yield
    when NULL, i.e. at par) and ``payments_per_year`` the effective frequency,
    so the priced book alone is enough to revalue a position later.
    ``bond_price`` is kept beside ``price`` (which subtracts the notional of a
    swap).
    """
    located = with_curve(valid, base).select(
        "position_id", "book_id", "curve_id", "type", "maturity_years", "coupon_rate", "payments_per_year",
        "notional", interpolated_ytm().alias("ytm"),
    )
    terms = located.select(
        "position_id", "book_id", "curve_id", "type", "maturity_years",
        F.coalesce(F.col("coupon_rate"), F.col("ytm")).alias("coupon_rate"),
        "payments_per_year", "notional", "ytm",
        coupon_periods(F.col("maturity_years"), F.col("payments_per_year")).alias("periods"),
    )
    args = (F.col("notional"), F.col("coupon_rate"), F.col("ytm"), F.col("periods"), F.col("payments_per_year"))
    out = terms.withColumn("bond_price", bond_price(*args)).withColumns(
        {
            "price": _value(F.col("bond_price")),
            "dv01": bond_dv01(*args),
            "convexity": bond_convexity(*args),
        }
    )
    if with_duration:
        out = out.withColumn("modified_duration", bond_modified_duration(*args))
    return out


def priced_book(priced: DataFrame) -> DataFrame:
    """The priced book in its published column order."""
    return priced.select(*PRICED_COLUMNS)


def tenor_bucket(maturity: Column) -> Column:
    """Grid tenor with the largest years not above the maturity ('1M' below the grid)."""
    expr = None
    for t, y in reversed(list(zip(TENORS, TENOR_YEARS))):
        expr = F.when(maturity >= F.lit(y), F.lit(t)) if expr is None else expr.when(maturity >= F.lit(y), F.lit(t))
    return expr.otherwise(F.lit(TENORS[0]))


def portfolio_dv01(priced: DataFrame) -> DataFrame:
    """Per book (NULL book its own group): position count and total DV01."""
    return priced.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_positions"), F.sum("dv01").alias("total_dv01"))


def dv01_by_tenor_bucket(priced: DataFrame) -> DataFrame:
    """DV01 per book, curve and maturity bucket on the grid."""
    return priced.groupBy("book_id", "curve_id", tenor_bucket(F.col("maturity_years")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_positions"), F.sum("dv01").alias("total_dv01")
    )


def top_dv01_positions(priced: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` largest-DV01 positions of each non-null book (ties: smaller id first).

    Two phases keep a hot book out of a single task: the top ``k`` within each
    (book, hash bucket of position) first, then the top ``k`` of those at
    most ``k * salt_buckets`` candidates per book. The first phase loses
    nothing, since a book's overall top ``k`` are each in their bucket's top ``k``.
    """
    order = [F.col("dv01").desc(), F.col("position_id").asc()]
    books = priced.where(F.col("book_id").isNotNull()).select(
        "book_id", "position_id", "dv01", F.pmod(F.xxhash64("position_id"), F.lit(salt_buckets)).alias("_b")
    )
    local = books.withColumn("_r", F.row_number().over(Window.partitionBy("book_id", "_b").orderBy(*order))).where(
        F.col("_r") <= k
    )
    final = local.withColumn("rank_in_book", F.row_number().over(Window.partitionBy("book_id").orderBy(*order)))
    return final.where(F.col("rank_in_book") <= k).select("book_id", "rank_in_book", "position_id", "dv01")


def _bumped_rates() -> Column:
    """Yield at the maturity when the tenor in ``_k`` of the joined curve is one basis point higher."""
    rates = [
        (F.col(c) + F.when(F.col("_k") == i, F.lit(KEY_RATE_BUMP_PCT)).otherwise(F.lit(0.0))) / 100
        for i, c in enumerate(WIDE_COLS)
    ]
    return interpolate_rate(F.col("maturity_years"), rates, TENOR_YEARS)


def _each_tenor() -> Column:
    return F.posexplode(F.array(*[F.lit(t) for t in TENORS])).alias("_k", "tenor")


def key_rate_dv01(priced: DataFrame, base: DataFrame) -> DataFrame:
    """Value change of each position when one base-curve tenor rises by one basis point.

    Each position meets its base curve once and is expanded nine ways in
    place (a narrow ``explode``); the bumped curve is re-interpolated and the
    position revalued with its effective coupon held. A knot that does not
    bracket the maturity leaves the yield, and so the value, bit-for-bit
    unchanged.
    """
    book = priced.select("position_id", "curve_id", "type", "maturity_years", "coupon_rate", "payments_per_year", "notional", "price")
    periods = coupon_periods(F.col("maturity_years"), F.col("payments_per_year"))
    value = _value(bond_price(F.col("notional"), F.col("coupon_rate"), _bumped_rates(), periods, F.col("payments_per_year")))
    bumped = with_curve(book, base.drop("as_of")).select("*", _each_tenor())
    return bumped.select("position_id", "tenor", (value - F.col("price")).alias("value_change"))


def book_key_rate_dv01(priced: DataFrame, base: DataFrame) -> DataFrame:
    """Key-rate value changes summed per book, curve and grid tenor (NULL book its own group).

    The hedging view of key-rate risk: what each book gains or loses when a
    single tenor of a curve rises by one basis point. A bond's value is linear
    in its face amount, so positions of equal book, curve, maturity and
    frequency are summed first and each such cell is valued nine times instead
    of every position.
    """
    m = F.col("payments_per_year")
    cell = ("book_id", "curve_id", "maturity_years", "payments_per_year")
    cells = priced.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("notional") * F.col("coupon_rate") / m).alias("_coupons"), F.sum("notional").alias("_face"),
    )
    joined = join_small_side(cells, base.drop("as_of"), ["curve_id"], salt_by=cell)
    periods = coupon_periods(F.col("maturity_years"), m)
    bumped = joined.select("*", _each_tenor()).withColumns({"_old": interpolated_ytm(), "_new": _bumped_rates()})
    (a0, v0), (a1, v1) = (annuity_and_discount(F.col(y), periods, m) for y in ("_old", "_new"))
    return bumped.groupBy("book_id", "curve_id", "tenor").agg(
        F.sum("_n").alias("n_positions"), F.sum(F.col("_coupons") * (a1 - a0) + F.col("_face") * (v1 - v0)).alias("value_change")
    )

import pytest
from pyspark.sql import functions as F

from curvewise.functions import bond_price, coupon_periods, interpolate_rate
from curvewise.grid import TENOR_YEARS
from curvewise.operators import valuation
from tests.helpers import SAMPLE_CURVE_PCT, positions, wide_curve

# Par book on the sample curve: 1,000,000 each, semiannual, coupon = own yield.
# Expected figures: ytm, price, dv01, modified duration, convexity.
GOLDEN_BOOK = {
    1: ("bond", 2.0, 0.0348, 1000000.0, 191.57045675, 1.91593791, 4.66732359),
    2: ("bond", 10.0, 0.0408, 1000000.0, 814.03235007, 8.14424515, 78.46019268),
    3: ("bond", 30.0, 0.0472, 1000000.0, 1594.10974090, 15.95957465, 369.87203418),
    4: ("swap", 5.0, 0.0365, 0.0, 453.15043001, 4.53269503, 23.81919397),
}


@pytest.fixture()
def golden_priced(spark):
    base = wide_curve(spark, "UST", SAMPLE_CURVE_PCT).drop("as_of")
    book = positions(spark, [(pid, 7, "UST", v[0], v[1], None, 2, 1_000_000.0) for pid, v in GOLDEN_BOOK.items()])
    return valuation.price_positions(book, base)


def test_golden_book(golden_priced):
    for r in golden_priced.collect():
        typ, mat, ytm, price, dv01, dur, conv = GOLDEN_BOOK[r.position_id]
        assert r.ytm == pytest.approx(ytm, abs=1e-12)
        assert r.coupon_rate == r.ytm
        assert r.price == price
        assert r.dv01 == pytest.approx(dv01, abs=1e-6)
        assert r.modified_duration == pytest.approx(dur, abs=1e-6)
        assert r.convexity == pytest.approx(conv, abs=1e-6)


def test_interpolation_is_linear_and_flat_beyond_the_ends(spark):
    df = spark.createDataFrame([(0.01,), (7.5,), (40.0,), (5.0,), (1 / 12,)], "t double")
    rates = [F.lit(y / 100) for y in SAMPLE_CURVE_PCT]
    got = [r.y for r in df.select(interpolate_rate(F.col("t"), rates, TENOR_YEARS).alias("y")).collect()]
    assert got == pytest.approx([0.0372, 0.03865, 0.0472, 0.0365, 0.0372], abs=1e-15)


def _price(spark, face, coupon, ytm, mat, m):
    df = spark.createDataFrame([(face, coupon, ytm, mat, m)], "n double, c double, y double, t double, m int")
    return df.select(bond_price(F.col("n"), F.col("c"), F.col("y"), coupon_periods(F.col("t"), F.col("m")), F.col("m")).alias("p")).first().p


def test_price_edge_cases(spark):
    assert _price(spark, 100.0, 0.04, 0.0, 2.0, 2) == pytest.approx(108.0)
    assert _price(spark, 100.0, 0.04, 0.05, 0.25, 2) == 100.0
    assert _price(spark, 100.0, 0.04, 0.05, 2.0, 2) == _price(spark, 100.0, 0.04, 0.05, 2.4, 2)


def test_no_periods_or_zero_notional_carry_no_risk(spark):
    base = wide_curve(spark, "UST", SAMPLE_CURVE_PCT).drop("as_of")
    book = positions(spark, [(1, 1, "UST", "bond", 0.25, 0.05, 2, 1e6), (2, 1, "UST", "bond", 5.0, 0.05, 2, 0.0)])
    for r in valuation.price_positions(book, base).collect():
        assert (r.dv01, r.modified_duration, r.convexity) == (0.0, 0.0, 0.0)


def test_short_positions_mirror_long_ones(spark):
    base = wide_curve(spark, "UST", SAMPLE_CURVE_PCT).drop("as_of")
    book = positions(spark, [(1, 1, "UST", "bond", 7.3, 0.05, 4, 1e6), (2, 1, "UST", "bond", 7.3, 0.05, 4, -1e6)])
    a, b = sorted(valuation.price_positions(book, base).collect(), key=lambda r: r.position_id)
    assert b.price == -a.price and b.dv01 == a.dv01
    assert b.modified_duration == pytest.approx(a.modified_duration, rel=1e-15)
    assert b.convexity == pytest.approx(a.convexity, rel=1e-12)


def test_closed_form_duration_matches_the_cash_flow_sum(spark):
    """Every row against a period-by-period sum in plain Python, near-zero yields included."""
    import random

    rng = random.Random(3)
    rows = []
    for i in range(400):
        m = rng.choice([1, 2, 4, 12])
        rows.append((i, 1, "UST", "bond", round(rng.uniform(0.3, 40), 4), rng.uniform(0, 0.1), m, rng.choice([1e5, -2e6])))
    curve = [rng.uniform(-0.5, 8) for _ in range(9)]
    base = wide_curve(spark, "UST", curve).drop("as_of")
    got = valuation.price_positions(positions(spark, rows), base).collect()
    for r in got:
        c, y, m, N = r.coupon_rate, r.ytm, r.payments_per_year, r.notional
        n = int(r.maturity_years * m)
        if n == 0:
            continue
        rr = y / m
        C = N * c / m
        p = C * n + N if rr == 0 else C * (1 - (1 + rr) ** (-n)) / rr + N / (1 + rr) ** n
        mac = sum((t / m) * ((C if t < n else C + N) / (1 + rr) ** t) / p for t in range(1, n + 1))
        assert r.modified_duration == pytest.approx(mac / (1 + rr), rel=1e-11)


def test_validation_reasons_in_order(spark):
    current = spark.createDataFrame(
        [
            (1, "bond", 5.0, 1e6, "UST"),
            (2, "future", 0.0, None, "NONE"),
            (3, "Bond", None, 1e6, "UST"),
            (4, "swap", 3.0, 1e6, "NONE"),
        ],
        "position_id bigint, type string, maturity_years double, notional double, curve_id string",
    )
    have = spark.createDataFrame([("UST",)], "curve_id string")
    got = {r.position_id: (r.valid, r.reasons) for r in valuation.check_positions(current, have).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["unknown_type", "bad_maturity", "missing_notional", "no_curve"])
    assert got[3] == (False, ["unknown_type", "bad_maturity"])
    assert got[4] == (False, ["no_curve"])


def test_tenor_buckets(spark):
    df = spark.createDataFrame([(0.05,), (1 / 12,), (0.9,), (5.0,), (7.5,), (35.0,)], "m double")
    got = [r.b for r in df.select(valuation.tenor_bucket(F.col("m")).alias("b")).collect()]
    assert got == ["1M", "1M", "6M", "5Y", "5Y", "30Y"]


def test_key_rate_dv01_is_zero_off_the_bracket(spark, golden_priced):
    base = wide_curve(spark, "UST", SAMPLE_CURVE_PCT)
    got = valuation.key_rate_dv01(golden_priced, base).toPandas()
    ten = got[got.position_id == 2].set_index("tenor").value_change
    assert (ten.drop(["10Y", "20Y"]) == 0).all()
    assert ten["10Y"] < 0 and ten["20Y"] == 0.0
    seven = positions(spark, [(9, 1, "UST", "bond", 7.5, None, 2, 1e6)])
    priced = valuation.price_positions(seven, base.drop("as_of"))
    kr = valuation.key_rate_dv01(priced, base).toPandas().set_index("tenor").value_change
    assert set(kr[kr != 0].index) == {"5Y", "10Y"}


def test_top_dv01_matches_a_full_sort(spark, sf01):
    from curvewise.plans.stages import DeskStages

    priced = DeskStages.from_folder(spark, sf01).priced
    got = valuation.top_dv01_positions(priced, k=10, salt_buckets=8).toPandas()
    p = priced.select("book_id", "position_id", "dv01").toPandas().dropna(subset=["book_id"])
    p = p.sort_values(["book_id", "dv01", "position_id"], ascending=[True, False, True])
    p["rank_in_book"] = p.groupby("book_id").cumcount() + 1
    want = p[p.rank_in_book <= 10]
    merged = want.merge(got, on=["book_id", "rank_in_book"], suffixes=("", "_got"))
    assert len(merged) == len(want) == len(got)
    assert (merged.position_id == merged.position_id_got).all()


def test_book_key_rate_dv01_sums_the_position_changes(spark, golden_priced):
    base = wide_curve(spark, "UST", SAMPLE_CURVE_PCT)
    per_position = valuation.key_rate_dv01(golden_priced, base).toPandas()
    per_book = valuation.book_key_rate_dv01(golden_priced, base).toPandas().set_index("tenor")
    assert len(per_book) == 9 and (per_book.n_positions == 4).all()
    want = per_position.groupby("tenor").value_change.sum()
    assert per_book.value_change.to_dict() == pytest.approx(want.to_dict(), rel=1e-12, abs=1e-9)

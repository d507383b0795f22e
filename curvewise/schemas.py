"""Declared schemas of every input and stage table."""

from __future__ import annotations

from pyspark.sql import types as T

from curvewise.grid import WIDE_COLS


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


def schema_from_spec(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with simple type names."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw inputs.
RATE_QUOTES = schema_from_spec(
    "curve_id string, tenor string, obs_date date, raw_value string, source_file string, loaded_at timestamp"
)
CURVES = schema_from_spec("curve_id string, currency string, curve_kind string, description string, created_on date")
TENOR_GRID = schema_from_spec("tenor string, tenor_idx int, years double")
POSITIONS = schema_from_spec(
    "position_id bigint, book_id bigint, curve_id string, instrument string, type string, "
    "maturity_years double, coupon_rate double, notional double, payments_per_year int, "
    "trade_date date, updated_at timestamp"
)
# Valid positions as valuation stores them (no free-text label or trade date).
BOOKS = schema_from_spec("book_id bigint, book_name string, desk string, region string, opened_on date, closed_on date")
MARKET_EVENTS = schema_from_spec("event_id bigint, label string, event_date date")

# Stage tables.
QUOTES = schema_from_spec("curve_id string, obs_date date, tenor string, yield_pct double, loaded_at timestamp")
WIDE_CURVE = schema_from_spec("curve_id string, obs_date date, " + ", ".join(f"{c} double" for c in WIDE_COLS))
CLEAN_HISTORY = schema_from_spec("curve_id string, obs_date date, tenor string, yield_pct double")
BASE_CURVES = schema_from_spec("curve_id string, tenor string, as_of date, yield_pct double")
DAILY_CHANGES = schema_from_spec("curve_id string, obs_date date, tenor string, change_pct double")
SCALING = schema_from_spec("curve_id string, tenor string, mean_pct double, scale_pct double")
LOADINGS = schema_from_spec("curve_id string, pc int, label string, tenor string, loading double")
VARIANCE = schema_from_spec(
    "curve_id string, pc int, label string, eigenvalue double, ratio_pct double, cumulative_pct double"
)
FACTOR_SCORES = schema_from_spec("curve_id string, obs_date date, pc int, score double")
SHOCK_SUMMARY = schema_from_spec(
    "curve_id string, pc int, label string, mean double, std_dev double, one_sigma double, two_sigma double, "
    "p05 double, p95 double, p01 double, p99 double, hist_min double, hist_max double"
)
SCENARIO_SHIFTS = schema_from_spec("curve_id string, pc int, shock_type string, tenor string, shift_bps double")
PRICED_BOOK = schema_from_spec(
    "position_id bigint, book_id bigint, curve_id string, type string, maturity_years double, "
    "coupon_rate double, payments_per_year int, notional double, ytm double, price double, dv01 double, "
    "modified_duration double, convexity double"
)
SCENARIO_PNL = schema_from_spec(
    "curve_id string, pc int, shock_type string, position_id bigint, book_id bigint, type string, "
    "base_price double, new_price double, base_ytm_pct double, new_ytm_pct double, delta_yield_bps double, "
    "total_pnl double, duration_pnl double, convexity_pnl double, residual_pnl double"
)

"""Column expressions: quote parsing, dates, interpolation and bond arithmetic.

Everything here builds native Spark expressions, so it runs inside whole-stage
code generation with no Python on the hot path.
"""

from curvewise.functions.bonds import (
    annuity_and_discount,
    bond_convexity,
    bond_dv01,
    bond_modified_duration,
    bond_price,
    coupon_periods,
)
from curvewise.functions.interpolation import interpolate_rate
from curvewise.functions.parsing import QUOTE_NUMBER_PATTERN, parse_quote_value, utc_date

__all__ = [
    "annuity_and_discount",
    "QUOTE_NUMBER_PATTERN",
    "bond_convexity",
    "bond_dv01",
    "bond_modified_duration",
    "bond_price",
    "coupon_periods",
    "interpolate_rate",
    "parse_quote_value",
    "utc_date",
]

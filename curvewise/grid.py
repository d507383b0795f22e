"""Fixed vocabularies of the desk: the pricing grid, factor labels and shock types.

These values define the data model. Wide tables carry one yield column per grid
tenor, named ``y_`` plus the lower-cased label, so the grid order here is also the
column order everywhere.
"""

from __future__ import annotations

# The nine pricing knots: tenor label, grid order and year fraction.
TENOR_GRID: tuple[tuple[str, int, float], ...] = (
    ("1M", 0, 1 / 12),
    ("3M", 1, 0.25),
    ("6M", 2, 0.5),
    ("1Y", 3, 1.0),
    ("2Y", 4, 2.0),
    ("5Y", 5, 5.0),
    ("10Y", 6, 10.0),
    ("20Y", 7, 20.0),
    ("30Y", 8, 30.0),
)

TENORS: tuple[str, ...] = tuple(t for t, _, _ in TENOR_GRID)
TENOR_YEARS: tuple[float, ...] = tuple(y for _, _, y in TENOR_GRID)
N_TENORS = len(TENORS)

# Cleaning thresholds: a date needs this many quoted tenors to survive, and a
# gap is filled from at most this many rows back.
MIN_QUOTED_TENORS = 7
FILL_LIMIT_ROWS = 3

# Number of factors fitted per curve and their display labels (en dash, U+2013).
N_FACTORS = 3
FACTOR_LABELS: tuple[str, ...] = ("PC1 – Level", "PC2 – Slope", "PC3 – Curvature")

# Sign conventions for the factors: level points up on average, slope is
# positive at the long end, curvature is non-positive at the belly.
SLOPE_ANCHOR_TENOR = "30Y"
CURVATURE_ANCHOR_TENOR = "10Y"

# Shock types built from score volatility, with their sigma multiples, then the
# two historical-extreme shock types. This is also the tie-break order of shocks.
SIGMA_SHOCKS: tuple[tuple[str, float], ...] = (
    ("1-sigma", 1.0),
    ("2-sigma", 2.0),
    ("-1-sigma", -1.0),
    ("-2-sigma", -2.0),
)
EXTREME_MAX_SHOCK = "Historical +Extreme"
EXTREME_MIN_SHOCK = "Historical -Extreme"
SHOCK_TYPES: tuple[str, ...] = tuple(s for s, _ in SIGMA_SHOCKS) + (EXTREME_MAX_SHOCK, EXTREME_MIN_SHOCK)

# Short grid labels of the sigma shocks used by the level/slope P&L grid.
SHORT_SHOCK_LABELS: tuple[tuple[str, str], ...] = (
    ("2-sigma", "2s"),
    ("1-sigma", "1s"),
    ("-1-sigma", "-1s"),
    ("-2-sigma", "-2s"),
)

# One basis point as a decimal rate, the bump for DV01 and convexity.
BUMP = 0.0001

# Instrument types the desk can value.
VALUABLE_TYPES: tuple[str, ...] = ("bond", "swap")
DEFAULT_PAYMENTS_PER_YEAR = 2


def wide_col(tenor: str) -> str:
    """Name of the wide yield column of a tenor, e.g. ``y_10y``."""
    return "y_" + tenor.lower()


WIDE_COLS: tuple[str, ...] = tuple(wide_col(t) for t in TENORS)

"""From the raw quote feed to typed quotes.

The feed has one row per delivered line of a per-curve, per-tenor series file.
Lines are repeated, re-delivered and corrected by later loads, so the typed
quote of a (curve, date, tenor) is the line with the latest ``loaded_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.functions import parse_quote_value
from curvewise.functions.parsing import is_junk, quote_number, reject_junk
from curvewise.grid import TENORS

QUOTE_KEY = ("curve_id", "obs_date", "tenor")


def parse_quote_values(raw: DataFrame) -> DataFrame:
    """Every raw line with its text read as a percent yield (NULL when missing)."""
    return raw.select(
        "curve_id", "tenor", "obs_date", "loaded_at", parse_quote_value(F.col("raw_value")).alias("yield_pct")
    )


def parsed_lines(raw: DataFrame, tenors: Sequence[str] = TENORS) -> DataFrame:
    """Grid lines with their text split into a number and a junk flag.

    The grid filter is a literal ``IN`` list, so it reaches the Parquet scan.
    Both parts are fixed-width, so the latest-line aggregates downstream can
    run as hash aggregates with partial aggregation before the shuffle.
    """
    return raw.where(F.col("tenor").isin(*tenors)).select(
        *QUOTE_KEY, "loaded_at", quote_number(F.col("raw_value")).alias("_value"),
        is_junk(F.col("raw_value")).alias("_junk"),
    )


def load_quotes(raw: DataFrame, tenors: Sequence[str] = TENORS) -> DataFrame:
    """Typed quotes: one row per grid (curve_id, obs_date, tenor), latest load wins.

    Lines sharing the latest load time are equal, so ``max_by`` is
    deterministic. Only the winning line counts: a later ``.`` replaces an
    earlier number, and junk text fails the job only when it wins.
    """
    return (
        parsed_lines(raw, tenors)
        .groupBy(*QUOTE_KEY)
        .agg(
            F.max_by("_value", "loaded_at").alias("_value"),
            F.max_by("_junk", "loaded_at").alias("_junk"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .select(*QUOTE_KEY, reject_junk(F.col("_value"), F.col("_junk")).alias("yield_pct"), "loaded_at")
    )

"""From the versioned position extract to current positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise import schemas

POSITION_COLUMNS = tuple(f.name for f in schemas.POSITIONS.fields)


# Columns valuation needs; the free-text label and the trade date are left out.
VALUATION_COLUMNS = (
    "position_id", "book_id", "curve_id", "type", "maturity_years", "coupon_rate", "notional",
    "payments_per_year", "updated_at",
)


def current_positions(positions: DataFrame, columns: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """The latest version (by ``updated_at``) of every position, columns as stored.

    One aggregate on ``position_id``: partial aggregation collapses versions
    and repeats before the shuffle, and no book or curve key is involved, so a
    hot book does not concentrate in one task. ``columns`` limits what is
    carried (and so what the scan reads); it must include ``position_id`` and
    ``updated_at``.
    """
    cols = [c for c in POSITION_COLUMNS if c in columns]
    others = [c for c in cols if c not in ("position_id", "updated_at")]
    return (
        positions.groupBy("position_id")
        .agg(F.max(F.struct("updated_at", *others)).alias("v"))
        .select(*[F.col("position_id") if c == "position_id" else F.col(f"v.{c}").alias(c) for c in cols])
    )

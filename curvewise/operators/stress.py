"""Reverse stress: the size of a factor move that costs a book a given share of its face amount."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.functions import annuity_and_discount, coupon_periods, interpolate_rate
from curvewise.grid import TENOR_YEARS, TENORS, WIDE_COLS
from curvewise.operators.history import fan_out_partitions
from curvewise.operators.joins import join_small_side

LOSS_SHARE = 0.01
MAX_SIGMAS = 20.0
# Moves at which books are valued. A value is a smooth function of the move, so a polynomial through them gives the rest.
NODES = 24
# Spacing of the moves searched for the first that is large enough, in sigmas.
SEARCH_STEP = 0.01


def _first_crossing_kernel(limit: float, nodes: int, step: float):
    """Smallest rise and fall of a factor that bring each row's loss to its target.

    A closure over plain values, so Python workers need not import this package.
    """

    def kernel(batches):
        import numpy as np
        import pandas as pd
        from numpy.polynomial import chebyshev

        at = np.cos(np.pi * (np.arange(nodes) + 0.5) / nodes)
        to_polynomial = np.linalg.inv(chebyshev.chebvander(at, nodes - 1))
        sizes = np.append(np.arange(0, limit, step), limit)
        searched = {sign: chebyshev.chebvander(sign * sizes / limit, nodes - 1) for sign in (1, -1)}

        def first(polynomial, target, sign):
            reached = searched[sign] @ polynomial >= target
            if not reached.any():
                return None
            i = int(reached.argmax())
            low, high = sizes[max(i - 1, 0)], sizes[i]
            for _ in range(45):
                middle = (low + high) / 2
                if chebyshev.chebval(sign * middle / limit, polynomial) >= target:
                    high = middle
                else:
                    low = middle
            return float(high)

        for rows in batches:
            found = []
            for book, pc, target, losses in zip(rows["book"], rows["pc"], rows["target"], rows["losses"]):
                polynomial = to_polynomial @ np.asarray(losses, dtype=float)
                found.append((book, pc, first(polynomial, target, 1), first(polynomial, target, -1)))
            yield pd.DataFrame(found, columns=["book", "pc", "up_sigmas", "down_sigmas"]).astype({"up_sigmas": float, "down_sigmas": float})

    return kernel


def reverse_stress(priced: DataFrame, base: DataFrame, scenarios: DataFrame, share: float = LOSS_SHARE, limit: float = MAX_SIGMAS) -> DataFrame:
    """(book_id, pc, up_sigmas, down_sigmas): the smallest move of each factor that costs a book ``share`` of its face amount.

    All curves move at once, each by the same multiple of its own one-sigma shift. A direction in which no move up to
    ``limit`` sigmas is enough is NULL. Only positions on curves with a factor model count, and books without any
    face amount there have no rows. Spark values the books at a fixed set of moves; the search runs on those sums.
    """
    one_sigma = scenarios.where(F.col("shock_type") == "1-sigma").groupBy("curve_id", "pc").agg(
        *[F.max(F.when(F.col("tenor") == t, F.col("shift_bps"))).alias("s_" + c) for t, c in zip(TENORS, WIDE_COLS)]
    )
    m = F.col("payments_per_year")
    cell = ("book_id", "curve_id", "maturity_years", "payments_per_year")
    cells = priced.groupBy(*cell).agg(
        F.sum(F.col("notional") * F.col("coupon_rate") / m).alias("_coupon"), F.sum("notional").alias("_face"),
        F.sum("bond_price").alias("_base"), F.sum(F.abs("notional")).alias("_gross"),
    ).repartition(fan_out_partitions(priced), *cell)

    def at_maturity(prefix: str, unit: float):
        return interpolate_rate(F.col("maturity_years"), [F.col(prefix + c) / unit for c in WIDE_COLS], TENOR_YEARS)

    # The yield at a maturity is linear in the move, so curves are read once for each cell and factor.
    read = join_small_side(cells, base.join(one_sigma, "curve_id"), ["curve_id"], salt_by=cell).select(
        *cell, "pc", "_coupon", "_face", "_base", "_gross", at_maturity("", 100).alias("_ytm"), at_maturity("s_", 10_000).alias("_sigma")
    )
    moves = limit * np.cos(np.pi * (np.arange(NODES) + 0.5) / NODES)
    moved = read.select("*", F.posexplode(F.array(*[F.lit(float(k)) for k in moves])).alias("_node", "_k"))
    annuity, discount = annuity_and_discount(F.col("_ytm") + F.col("_k") * F.col("_sigma"), coupon_periods(F.col("maturity_years"), m), m)
    losses = moved.groupBy("book_id", "pc", "_node").agg(
        F.sum(F.col("_base") - F.col("_coupon") * annuity - F.col("_face") * discount).alias("_loss"), (share * F.sum("_gross")).alias("_target")
    )
    books = losses.groupBy("book_id", "pc").agg(
        F.max("_target").alias("target"), F.array_sort(F.collect_list(F.struct("_node", "_loss"))).getField("_loss").alias("losses")
    )
    # As text, since pandas would turn ids beside a NULL into floating-point numbers.
    searched = books.where("target > 0").withColumn("book", F.col("book_id").cast("string")).drop("book_id")
    found = searched.mapInPandas(_first_crossing_kernel(limit, NODES, SEARCH_STEP), "book string, pc int, up_sigmas double, down_sigmas double")
    return found.select(F.col("book").cast("bigint").alias("book_id"), "pc", "up_sigmas", "down_sigmas")

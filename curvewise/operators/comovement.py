"""How closely curves move together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dates on which both curves of a pair must have a score.
MIN_COMMON_DATES = 60
# Curves in a block, on average; a task compares two blocks.
BLOCK_CURVES = 128


def _block_pair_kernel(min_dates: int):
    """Correlations of all pairs of curves between two blocks, from matrix products over their dates.

    A closure over plain values, so Python workers need not import this package.
    """

    def kernel(key, rows):
        import numpy as np
        import pandas as pd

        wide = rows.pivot(index="obs_date", columns="curve_id", values="score")
        names = wide.columns.to_numpy()
        block = rows.drop_duplicates("curve_id").set_index("curve_id")["_block"][names].to_numpy()
        scores = wide.to_numpy(dtype=float)
        known = ~np.isnan(scores)
        x, k = np.where(known, scores, 0.0), known.astype(float)
        n, total, square = k.T @ k, x.T @ k, (x * x).T @ k
        with np.errstate(divide="ignore", invalid="ignore"):
            spread = square - total * total / n
            corr = (x.T @ x - total * total.T / n) / np.sqrt(spread * spread.T)
            share = spread / square
        smaller = names[:, None] < names[None, :]
        wanted = (n >= min_dates) & smaller & ((block[:, None] != block[None, :]) | (key[0] == key[1]))
        # Sums lose digits where a score hardly moves; such pairs are worked out from the scores themselves.
        for a, b in np.argwhere(wanted & ~(np.minimum(share, share.T) > 1e-4)):
            both = known[:, a] & known[:, b]
            u, v = scores[both, a], scores[both, b]
            if np.ptp(u) == 0 or np.ptp(v) == 0:
                corr[a, b] = np.nan
            else:
                u, v = u - u.mean(), v - v.mean()
                corr[a, b] = (u @ v) / np.sqrt((u @ u) * (v @ v))
        a, b = np.nonzero(wanted)
        return pd.DataFrame({"curve_a": names[a], "curve_b": names[b], "n_dates": n[a, b].astype("int64"), "level_corr": np.clip(corr[a, b], -1, 1)})

    return kernel


def curve_comovement(scores: DataFrame, n_curves: int, min_dates: int = MIN_COMMON_DATES, block_curves: int = BLOCK_CURVES) -> DataFrame:
    """(curve_a, curve_b, n_dates, level_corr): Pearson correlation of two curves' scores over the dates they share.

    ``scores`` has (curve_id, obs_date, score). Every pair of different curves with ``min_dates`` common dates has one
    row; the correlation is NULL if either score is constant on them. Curves are dealt into blocks and each task
    compares two blocks, so it holds a bounded number of histories, and a score is copied once a block instead of
    once a curve.
    """
    blocks = -(-max(n_curves, 1) // block_curves)
    own = F.pmod(F.xxhash64("curve_id"), F.lit(blocks)).cast("int")
    dealt = scores.select("curve_id", "obs_date", "score", own.alias("_block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other"))
    pairs = dealt.select("curve_id", "obs_date", "score", "_block", F.least("_block", "_other").alias("_a"), F.greatest("_block", "_other").alias("_b"))
    schema = "curve_a string, curve_b string, n_dates bigint, level_corr double"
    return pairs.groupBy("_a", "_b").applyInPandas(_block_pair_kernel(min_dates), schema)

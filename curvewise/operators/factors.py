"""Level, slope and curvature factors of daily curve changes.

The heavy work is native Spark: means, population scales and the 45 distinct
cross products of standardized changes are aggregated per fit key (a curve, or
a curve and a rolling window). Only the fitted 9 x 9 correlation matrix of each
key crosses to Python, where NumPy's symmetric eigensolver runs on it; that is
one small row per key, never a curve's history.

Every function takes ``keys``: the columns that identify one fit. The main fit
uses ``("curve_id",)``; rolling refits add the window end. All windows and
aggregates are partitioned by keys that start with ``curve_id``, so after the
change window has partitioned the data they run without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvewise.grid import (
    CURVATURE_ANCHOR_TENOR,
    FACTOR_LABELS,
    N_FACTORS,
    N_TENORS,
    SLOPE_ANCHOR_TENOR,
    TENORS,
    WIDE_COLS,
)

# Smallest scale treated as a varying tenor; below it the tenor is constant and
# gets scale 1, so its standardized changes are 0.
MIN_SCALE = 2.2e-15
# A fit needs at least this many change dates.
MIN_CHANGE_DATES = 3

KEY = ("curve_id",)


def mean_col(c: str) -> str:
    return "mean_" + c


def scale_col(c: str) -> str:
    return "scale_" + c


def z_col(c: str) -> str:
    return "z_" + c


def loading_col(pc: int, c: str) -> str:
    return f"l{pc}_{c}"


def factor_label(pc: Column) -> Column:
    """Display label of a 1-based factor number."""
    return F.element_at(F.array(*[F.lit(x) for x in FACTOR_LABELS]), pc)


def standardize(changes: DataFrame, keys: Sequence[str] = KEY, min_dates: int = MIN_CHANGE_DATES) -> DataFrame:
    """Wide changes with each tenor's mean, population scale and z-score per key.

    Keys with fewer than ``min_dates`` change dates are dropped: they get no
    model anywhere. Adds ``n_dates`` and, per tenor column ``c``,
    ``mean_c``, ``scale_c`` and ``z_c``.
    """
    wk = Window.partitionBy(*keys)
    stats = changes.select(
        "*",
        F.count(F.lit(1)).over(wk).alias("n_dates"),
        *[F.avg(c).over(wk).alias(mean_col(c)) for c in WIDE_COLS],
        *[F.stddev_pop(c).over(wk).alias("_sd_" + c) for c in WIDE_COLS],
    ).where(F.col("n_dates") >= min_dates)
    return stats.select(
        *[c for c in stats.columns if not c.startswith("_sd_")],
        *[
            F.when(F.col("_sd_" + c) < MIN_SCALE, F.lit(1.0)).otherwise(F.col("_sd_" + c)).alias(scale_col(c))
            for c in WIDE_COLS
        ],
    ).select(
        "*", *[((F.col(c) - F.col(mean_col(c))) / F.col(scale_col(c))).alias(z_col(c)) for c in WIDE_COLS]
    )


def scaling(std: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per key with its nine means and scales (wide)."""
    return std.groupBy(*keys).agg(
        *[F.first(mean_col(c)).alias(mean_col(c)) for c in WIDE_COLS],
        *[F.first(scale_col(c)).alias(scale_col(c)) for c in WIDE_COLS],
    )


def scaling_long(std: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The scaling table: (keys..., tenor, mean_pct, scale_pct)."""
    cells = F.array(
        *[
            F.struct(F.lit(t).alias("tenor"), F.col(mean_col(c)).alias("mean_pct"), F.col(scale_col(c)).alias("scale_pct"))
            for t, c in zip(TENORS, WIDE_COLS)
        ]
    )
    return scaling(std, keys).select(*keys, F.inline(cells))


def _pair_col(i: int, j: int) -> str:
    a, b = min(i, j), max(i, j)
    return f"_corr_{a}_{b}"


def correlations(std: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key: the mean over dates of z_a * z_b for the 45 tenor pairs a <= b.

    Returns keys, ``n_dates`` and ``corr``: the full 81-entry matrix in grid
    order, row by row, filled from the symmetric half.
    """
    z = [z_col(c) for c in WIDE_COLS]
    pairs = [(i, j) for i in range(N_TENORS) for j in range(i, N_TENORS)]
    agg = std.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_dates"),
        *[F.avg(F.col(z[i]) * F.col(z[j])).alias(_pair_col(i, j)) for i, j in pairs],
    )
    matrix = F.array(*[F.col(_pair_col(i, j)) for i in range(N_TENORS) for j in range(N_TENORS)])
    return agg.select(*keys, "n_dates", matrix.alias("corr"))


def correlations_long(corr: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """(keys..., tenor_a, tenor_b, corr) rows, 81 per key."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("tenor_a"), F.lit(b).alias("tenor_b"), F.col("corr")[i * N_TENORS + j].alias("corr"))
            for i, a in enumerate(TENORS)
            for j, b in enumerate(TENORS)
        ]
    )
    return corr.select(*keys, F.inline(cells))


def _eigen_fit(n_tenors: int, n_factors: int):
    """A batch function for ``mapInPandas``: eigen-decompose each row's matrix.

    Defined as a closure over plain values so that Python workers can
    unpickle it without importing this package.
    """

    def fit(batches):
        import numpy as np

        for pdf in batches:
            eigenvalues, loadings = [], []
            for flat in pdf["corr"]:
                matrix = np.asarray(flat, dtype=np.float64).reshape(n_tenors, n_tenors)
                values, vectors = np.linalg.eigh(matrix)
                order = np.argsort(values)[::-1]
                values, vectors = values[order], vectors[:, order]
                top = vectors[:, :n_factors].T.copy()
                eigenvalues.append(values.tolist())
                loadings.append(top.ravel().tolist())
            yield pdf.drop(columns=["corr"]).assign(eigenvalues=eigenvalues, loadings=loadings)

    return fit


def fit_factors(corr: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Factor model per key from its correlation row.

    Returns keys, ``n_dates``, ``eigenvalues`` (all nine, decreasing, of the
    correlation matrix) and ``loadings`` (``N_FACTORS`` x 9, row by row) with
    the sign conventions applied: factor 1 has a non-negative mean loading,
    factor 2 a non-negative long-end loading, factor 3 a non-positive belly.
    Rows are independent, so no shuffle is needed.
    """
    key_fields = [corr.schema[k] for k in keys]
    out_schema = T.StructType(
        key_fields
        + [
            T.StructField("n_dates", T.LongType()),
            T.StructField("eigenvalues", T.ArrayType(T.DoubleType())),
            T.StructField("loadings", T.ArrayType(T.DoubleType())),
        ]
    )
    fitted = corr.select(*keys, "n_dates", "corr").mapInPandas(_eigen_fit(N_TENORS, N_FACTORS), out_schema)
    return fitted.withColumn("loadings", oriented_array(F.col("loadings")))


def _reads_backwards(pc: int, anchor: Column) -> Column:
    """Whether a factor's sign must change, given its anchor (see :func:`orient_loadings`)."""
    return anchor > 0 if pc == 3 else anchor < 0


def oriented_array(loadings: Column) -> Column:
    """The ``N_FACTORS`` x 9 loadings of one model row with every factor oriented."""
    parts = []
    for pc in range(1, N_FACTORS + 1):
        part = F.slice(loadings, (pc - 1) * N_TENORS + 1, N_TENORS)
        anchor = {
            1: F.aggregate(part, F.lit(0.0), lambda acc, v: acc + v),
            2: part[TENORS.index(SLOPE_ANCHOR_TENOR)],
            3: part[TENORS.index(CURVATURE_ANCHOR_TENOR)],
        }[pc]
        parts.append(F.when(_reads_backwards(pc, anchor), F.transform(part, lambda v: -v)).otherwise(part))
    return F.concat(*parts)


def orient_loadings(loadings: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Long loadings of arbitrary sign, turned so that level, slope and curvature read the usual way.

    A factor's ``anchor`` decides: the mean loading of factor 1 and the 30Y loading of factor 2 must not be
    negative, the 10Y loading of factor 3 not positive. All nine loadings of a factor change sign together.
    ``anchor`` is returned as it is after turning.
    """
    factor = Window.partitionBy(*keys, "pc")

    def at(tenor: str) -> Column:
        return F.max(F.when(F.col("tenor") == tenor, F.col("loading"))).over(factor)

    anchor = (
        F.when(F.col("pc") == 1, F.avg("loading").over(factor))
        .when(F.col("pc") == 2, at(SLOPE_ANCHOR_TENOR))
        .otherwise(at(CURVATURE_ANCHOR_TENOR))
    )
    turn = F.when(F.col("pc") == 3, _reads_backwards(3, F.col("anchor"))).otherwise(_reads_backwards(1, F.col("anchor")))
    sign = F.when(turn, F.lit(-1.0)).otherwise(F.lit(1.0))
    return loadings.withColumn("anchor", anchor).withColumns(
        {"loading": F.col("loading") * sign, "anchor": F.col("anchor") * sign}
    )


def loadings_long(model: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """(keys..., pc, label, tenor, loading), one row per factor and tenor."""
    cells = F.array(
        *[
            F.struct(
                F.lit(p + 1).alias("pc"),
                F.lit(FACTOR_LABELS[p]).alias("label"),
                F.lit(t).alias("tenor"),
                F.col("loadings")[p * N_TENORS + i].alias("loading"),
            )
            for p in range(N_FACTORS)
            for i, t in enumerate(TENORS)
        ]
    )
    return model.select(*keys, F.inline(cells))


def model_of_loadings(loadings: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Long loadings packed as :func:`fit_factors` returns them: keys and the ``loadings`` array."""
    cells = [
        F.max(F.when((F.col("pc") == p + 1) & (F.col("tenor") == t), F.col("loading"))) for p in range(N_FACTORS) for t in TENORS
    ]
    return loadings.groupBy(*keys).agg(F.array(*cells).alias("loadings"))


def loadings_wide(model: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per key with a column per factor and tenor."""
    return model.select(
        *keys,
        *[
            F.col("loadings")[p * N_TENORS + i].alias(loading_col(p + 1, c))
            for p in range(N_FACTORS)
            for i, c in enumerate(WIDE_COLS)
        ],
    )


def explained_variance(model: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key and factor: sample-variance eigenvalue, share and running share in percent.

    Eigenvalues of the correlation matrix are rescaled by n / (n - 1) to the
    sample variance of the factor's scores; the share divides by the sum of
    all nine on the same scale.
    """
    scale = F.col("n_dates") / (F.col("n_dates") - 1)
    scaled = F.transform("eigenvalues", lambda v: v * scale)
    total = F.aggregate(scaled, F.lit(0.0), lambda acc, v: acc + v)
    base = model.select(*keys, scaled.alias("_ev"), total.alias("_total"))
    cells = F.array(
        *[
            F.struct(
                F.lit(p + 1).alias("pc"),
                F.lit(FACTOR_LABELS[p]).alias("label"),
                F.col("_ev")[p].alias("eigenvalue"),
                (F.lit(100.0) * F.col("_ev")[p] / F.col("_total")).alias("ratio_pct"),
            )
            for p in range(N_FACTORS)
        ]
    )
    rows = base.select(*keys, F.inline(cells))
    running = Window.partitionBy(*keys).orderBy("pc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("cumulative_pct", F.sum("ratio_pct").over(running))


def score_columns(pcs: int = N_FACTORS, z_prefix: str = "z_") -> list[Column]:
    """``score_p`` = sum over tenors of z times the factor's loading."""
    out = []
    for p in range(1, pcs + 1):
        terms = [F.col(z_prefix + c) * F.col(loading_col(p, c)) for c in WIDE_COLS]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total.alias(f"score_{p}"))
    return out


def factor_scores_wide(std: DataFrame, model: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Standardized changes joined to their key's loadings, with the factor scores.

    ``std`` is already partitioned by curve from the change window, so the
    join moves only the one-row-per-key model side.
    """
    joined = std.join(loadings_wide(model, keys), list(keys))
    return joined.select("*", *score_columns())


def scores_long(scored: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """(keys..., obs_date, pc, score) rows."""
    cells = F.array(*[F.struct(F.lit(p).alias("pc"), F.col(f"score_{p}").alias("score")) for p in range(1, N_FACTORS + 1)])
    return scored.select(*keys, "obs_date", F.inline(cells))


def reconstruction_error(scored: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key and date: RMS of the unexplained standardized move, and share explained.

    The residual of a tenor is z minus the sum over factors of score times
    loading; ``share_explained`` is NULL when every z of the date is 0.
    """
    residuals = []
    for c in WIDE_COLS:
        fitted = F.col("score_1") * F.col(loading_col(1, c))
        for p in range(2, N_FACTORS + 1):
            fitted = fitted + F.col(f"score_{p}") * F.col(loading_col(p, c))
        residuals.append(F.col(z_col(c)) - fitted)
    ssr = sum((r * r for r in residuals[1:]), residuals[0] * residuals[0])
    z = [F.col(z_col(c)) for c in WIDE_COLS]
    ssz = sum((v * v for v in z[1:]), z[0] * z[0])
    return scored.select(
        *keys,
        "obs_date",
        F.sqrt(ssr / F.lit(float(N_TENORS))).alias("rmse_z"),
        F.when(ssz == 0, F.lit(None).cast("double")).otherwise(1 - ssr / ssz).alias("share_explained"),
    )


def rolling_windows(changes: DataFrame, window: int = 250, step: int = 21) -> DataFrame:
    """Assign every change date to each rolling window of a curve that holds it.

    Window k (k = 0, 1, ...) holds the ``window`` consecutive change dates
    ending at the ``window + k * step``-th date, while that date exists. A date
    belongs to about ``window / step`` windows; the expansion is a narrow
    ``explode`` within the curve's partition, and ``window_end`` is the date
    that ends the window.
    """
    w = Window.partitionBy("curve_id").orderBy("obs_date")
    indexed = changes.select(
        "*",
        F.row_number().over(w).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy("curve_id")).alias("_n"),
    ).where(F.col("_n") >= window)
    k_lo = F.greatest(F.lit(0), F.ceil((F.col("_i") - window) / F.lit(step)).cast("int"))
    k_hi = F.least(F.floor((F.col("_i") - 1) / F.lit(step)), F.floor((F.col("_n") - window) / F.lit(step))).cast("int")
    exploded = indexed.where(k_lo <= k_hi).select(
        "*", F.explode(F.sequence(k_lo, k_hi)).alias("_k")
    )
    ends = Window.partitionBy("curve_id", "_k")
    return exploded.select(
        *[c for c in changes.columns], F.max("obs_date").over(ends).alias("window_end")
    )

"""Shock calibration: score statistics, scenario shifts and shocked curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvewise.grid import (
    EXTREME_MAX_SHOCK,
    EXTREME_MIN_SHOCK,
    SHOCK_TYPES,
    SIGMA_SHOCKS,
    TENORS,
    WIDE_COLS,
    wide_col,
)
from curvewise.operators.factors import factor_label

# Percentile levels reported for each factor, with their column names.
SUMMARY_PERCENTILES: tuple[tuple[str, float], ...] = (("p05", 0.05), ("p95", 0.95), ("p01", 0.01), ("p99", 0.99))


def exact_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Sequence[tuple[str, float]],
    extra: Sequence[Column] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Linear-interpolation percentiles per key, exactly.

    Sort the n values of a key as x_0..x_(n-1); for level q let h = (n - 1) q
    and take x_floor(h) + (h - floor(h)) (x_(floor(h)+1) - x_floor(h)). One
    window ranks each key's values (a key's group is one curve's dates, bounded
    by the calendar); a hash aggregate then picks the two neighbours per level.
    ``extra`` aggregates (over the columns named in ``carry``, and ``_v``)
    are computed in the same pass, so no join back is needed and NULL keys
    stay their own group.
    """
    ranked = values.select(
        *keys,
        *carry,
        F.col(value).alias("_v"),
        (F.row_number().over(Window.partitionBy(*keys).orderBy(value)) - 1).alias("_r"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"),
    )
    aggs: list[Column] = [F.first("_n").alias("_n"), *extra]
    for name, q in levels:
        h = (F.col("_n") - 1) * F.lit(q)
        lo = F.floor(h)
        aggs.append(F.max(F.when(F.col("_r") == lo, F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_r") == lo + 1, F.col("_v"))).alias(f"_{name}_hi"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    outs = []
    for name, q in levels:
        h = (F.col("_n") - 1) * F.lit(q)
        frac = h - F.floor(h)
        lo, hi = F.col(f"_{name}_lo"), F.coalesce(F.col(f"_{name}_hi"), F.col(f"_{name}_lo"))
        outs.append((lo + frac * (hi - lo)).alias(name))
    extra_names = [c for c in picked.columns if c not in keys and not c.startswith("_")]
    return picked.select(*keys, *extra_names, *outs)


def shock_summary(scores: DataFrame) -> DataFrame:
    """Per curve and factor: mean, sample std, sigma sizes, percentiles, extremes."""
    keys = ("curve_id", "pc")
    stats = exact_percentiles(
        scores,
        keys,
        "score",
        SUMMARY_PERCENTILES,
        extra=(
            F.avg("_v").alias("mean"),
            F.stddev_samp("_v").alias("std_dev"),
            F.min("_v").alias("hist_min"),
            F.max("_v").alias("hist_max"),
        ),
    )
    return stats.select(
        "curve_id",
        "pc",
        factor_label(F.col("pc")).alias("label"),
        "mean",
        "std_dev",
        F.col("std_dev").alias("one_sigma"),
        (F.col("std_dev") * 2.0).alias("two_sigma"),
        "p05",
        "p95",
        "p01",
        "p99",
        "hist_min",
        "hist_max",
    )


def approx_percentiles(scores: DataFrame, keys: Sequence[str], value: str,
                       levels: Sequence[tuple[str, float]], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per key from a mergeable sketch.

    Every result is an observed value, and its rank is within n / accuracy of
    q n. The sketch is built by partial aggregation, so no key's values are
    ever gathered in one place.
    """
    qs = F.percentile_approx(value, [q for _, q in levels], accuracy)
    return scores.groupBy(*keys).agg(qs.alias("_q")).select(
        *keys, *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(levels)]
    )


def _score_shocks(extremes: bool, sigmas: bool) -> Column:
    """The shock types of a factor, each with the score that it stands for."""
    shocks = [(shock, F.col("std_dev") * k) for shock, k in SIGMA_SHOCKS] if sigmas else []
    if extremes:
        shocks += [(EXTREME_MAX_SHOCK, F.col("hist_max")), (EXTREME_MIN_SHOCK, F.col("hist_min"))]
    return F.array(*[F.struct(F.lit(shock).alias("shock_type"), score.alias("score")) for shock, score in shocks])


def _shifts(loadings: DataFrame, scaling: DataFrame, summary: DataFrame, shocks: Column) -> DataFrame:
    """``shift_bps = loading * score * scale_pct * 100`` for each shock; the mean change is not added back."""
    rows = loadings.join(scaling.select("curve_id", "tenor", "scale_pct"), ["curve_id", "tenor"]).join(
        summary.select("curve_id", "pc", shocks.alias("_shocks")), ["curve_id", "pc"]
    )
    return rows.select("curve_id", "pc", "tenor", "loading", "scale_pct", F.inline("_shocks")).select(
        "curve_id", "pc", "shock_type", "tenor", (F.col("loading") * F.col("score") * F.col("scale_pct") * 100).alias("shift_bps")
    )


def sigma_shocks(loadings: DataFrame, scaling: DataFrame, summary: DataFrame) -> DataFrame:
    """Shifts of +-1 and +-2 score sigmas, in basis points; mirrored shocks are exact negatives."""
    return _shifts(loadings, scaling, summary, _score_shocks(extremes=False, sigmas=True))


def extreme_shocks(loadings: DataFrame, scaling: DataFrame, summary: DataFrame) -> DataFrame:
    """Shifts from the largest and smallest observed score, in basis points."""
    return _shifts(loadings, scaling, summary, _score_shocks(extremes=True, sigmas=False))


def scenario_table(loadings: DataFrame, scaling: DataFrame, summary: DataFrame) -> DataFrame:
    """All scenario shifts: factors x the six shock types x grid tenors, from one join of the inputs."""
    return _shifts(loadings, scaling, summary, _score_shocks(extremes=True, sigmas=True))


def shock_order(shock_type: Column) -> Column:
    """Position of a shock type in the standard order (1-based)."""
    return F.array_position(F.array(*[F.lit(s) for s in SHOCK_TYPES]), shock_type)


def shifts_wide(scenarios: DataFrame) -> DataFrame:
    """One row per (curve_id, pc, shock_type) with a shift column per tenor (NULL if absent)."""
    return scenarios.groupBy("curve_id", "pc", "shock_type").agg(
        *[F.max(F.when(F.col("tenor") == t, F.col("shift_bps"))).alias("s_" + wide_col(t)) for t in TENORS]
    )


def shocked_wide(base: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Shocked curves, one wide row per curve and scenario, yields in percent.

    ``yield = base + shift_bps / 100``; a tenor without a shift keeps its base
    yield. Yields have no floor. Only curves with both a base curve and
    scenarios appear.
    """
    shifts = shifts_wide(scenarios)
    joined = base.join(shifts, "curve_id")
    return joined.select(
        "curve_id",
        "pc",
        "shock_type",
        *[
            F.when(F.col("s_" + c).isNull(), F.col(c)).otherwise(F.col(c) + F.col("s_" + c) / 100).alias(c)
            for c in WIDE_COLS
        ],
    )


def shocked_curves_long(base: DataFrame, scenarios: DataFrame) -> DataFrame:
    """(curve_id, pc, shock_type, tenor, base_yield_pct, yield_pct) per scenario and tenor."""
    shifts = shifts_wide(scenarios)
    joined = base.join(shifts, "curve_id")
    cells = F.array(
        *[
            F.struct(
                F.lit(t).alias("tenor"),
                F.col(c).alias("base_yield_pct"),
                F.when(F.col("s_" + c).isNull(), F.col(c)).otherwise(F.col(c) + F.col("s_" + c) / 100).alias("yield_pct"),
            )
            for t, c in zip(TENORS, WIDE_COLS)
        ]
    )
    return joined.select("curve_id", "pc", "shock_type", F.inline(cells))


def shifted_curves(base: DataFrame, scenarios: DataFrame, tenor_grid: DataFrame) -> DataFrame:
    """Base curve (pc 0, 'base') beside its sigma-shocked curves, by maturity.

    Only curves with a model appear; extreme shocks are left out.
    """
    sigma = scenarios.where(F.col("shock_type").isin(*[s for s, _ in SIGMA_SHOCKS]))
    shocked = shocked_curves_long(base, sigma).select("curve_id", "pc", "shock_type", "tenor", "yield_pct")
    modelled = base.join(scenarios.select("curve_id").distinct(), "curve_id", "left_semi")
    base_rows = (
        modelled.select("curve_id", F.inline(F.array(*[F.struct(F.lit(t).alias("tenor"), F.col(c).alias("yield_pct")) for t, c in zip(TENORS, WIDE_COLS)])))
        .select("curve_id", F.lit(0).alias("pc"), F.lit("base").alias("shock_type"), "tenor", "yield_pct")
    )
    grid = tenor_grid.select("tenor", "years")
    return base_rows.unionByName(shocked).join(grid, "tenor").select(
        "curve_id", "pc", "shock_type", "tenor", "years", "yield_pct"
    )

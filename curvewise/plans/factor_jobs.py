"""Jobs that fit, inspect and store the factor model and calibrate shocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvewise import schemas
from curvewise.grid import TENORS, WIDE_COLS
from curvewise.operators import comovement, curves, factors, shocks
from curvewise.operators.factors import mean_col, scale_col, z_col
from curvewise.plans.stages import DeskStages
from curvewise.session import new_run_folder
from curvewise.sources.tables import InputTables, read_parquet_table, write_and_reload, write_parquet

ROLLING_WINDOW = 250
ROLLING_STEP = 21
HOLDOUT_DATES = 60


def standardize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change with its tenor's mean, population scale and z-score."""
    std = DeskStages.from_folder(spark, data_dir).std
    cells = F.array(
        *[
            F.struct(
                F.lit(t).alias("tenor"), F.col(c).alias("change_pct"), F.col(mean_col(c)).alias("mean_pct"),
                F.col(scale_col(c)).alias("scale_pct"), F.col(z_col(c)).alias("z"),
            )
            for t, c in zip(TENORS, WIDE_COLS)
        ]
    )
    return std.select("curve_id", "obs_date", F.inline(cells))


def change_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 9 x 9 correlation matrix of standardized changes per curve, long."""
    return factors.correlations_long(DeskStages.from_folder(spark, data_dir).corr)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oriented level, slope and curvature loadings per curve, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "pca_loadings")
    return write_and_reload(stages.loadings, f"{out}/loadings", schemas.LOADINGS, "loadings")


def orient_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oriented loadings with the sign rule each factor answers to.

    Factor 1 is oriented by its mean loading, factor 2 by its 30Y loading and
    factor 3 by its 10Y loading; ``anchor`` is the value the rule reads.
    """
    return factors.orient_loadings(DeskStages.from_folder(spark, data_dir).loadings)


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of each factor per curve, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "explained_variance")
    return write_and_reload(stages.variance, f"{out}/variance", schemas.VARIANCE, "variance")


def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every change date on the three factors, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "factor_scores")
    return write_and_reload(stages.scores, f"{out}/factor_scores", schemas.FACTOR_SCORES, "factor_scores")


def pca_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change date: how much of the standardized move the factors leave unexplained."""
    return factors.reconstruction_error(DeskStages.from_folder(spark, data_dir).scored)


def rolling_factor_loadings(spark: SparkSession, data_dir: str, window: int = ROLLING_WINDOW,
                            step: int = ROLLING_STEP) -> DataFrame:
    """Oriented loadings refitted on rolling windows of change dates."""
    keys = ("curve_id", "window_end")
    windows = factors.rolling_windows(DeskStages.from_folder(spark, data_dir).changes, window, step)
    model = factors.fit_factors(factors.correlations(factors.standardize(windows, keys), keys), keys)
    return factors.loadings_long(model, keys)


def score_new_changes(spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DATES) -> DataFrame:
    """Scores of each curve's last ``holdout`` change dates under a model fitted on the rest."""
    changes = DeskStages.from_folder(spark, data_dir).changes
    ranked = changes.select(
        "*",
        F.row_number().over(Window.partitionBy("curve_id").orderBy(F.col("obs_date").desc())).alias("_back"),
        F.count(F.lit(1)).over(Window.partitionBy("curve_id")).alias("_n"),
    ).where(F.col("_n") >= holdout + factors.MIN_CHANGE_DATES)
    train = ranked.where(F.col("_back") > holdout).drop("_back", "_n")
    held = ranked.where(F.col("_back") <= holdout).drop("_back", "_n")
    std = factors.standardize(train)
    model = factors.fit_factors(factors.correlations(std))
    scale = factors.scaling(std)
    z = held.join(scale, "curve_id").select(
        "curve_id", "obs_date",
        *[((F.col(c) - F.col(mean_col(c))) / F.col(scale_col(c))).alias(z_col(c)) for c in WIDE_COLS],
    )
    scored = z.join(factors.loadings_wide(model), "curve_id").select("curve_id", "obs_date", *factors.score_columns())
    return factors.scores_long(scored)


def shock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per curve and factor, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "shock_summary")
    return write_and_reload(stages.summary, f"{out}/shock_summary", schemas.SHOCK_SUMMARY, "shock_summary")


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based tail percentiles of each factor's scores."""
    levels = (("p01", 0.01), ("p05", 0.05), ("p95", 0.95), ("p99", 0.99))
    return shocks.approx_percentiles(DeskStages.from_folder(spark, data_dir).scores, ("curve_id", "pc"), "score", levels)


def sigma_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plus and minus one and two sigma shifts per curve and factor."""
    s = DeskStages.from_folder(spark, data_dir)
    return shocks.sigma_shocks(s.loadings, s.scaling, s.summary)


def extreme_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical-extreme shifts per curve and factor."""
    s = DeskStages.from_folder(spark, data_dir)
    return shocks.extreme_shocks(s.loadings, s.scaling, s.summary)


def scenario_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eighteen scenario shifts per curve, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "scenario_table")
    return write_and_reload(stages.scenarios, f"{out}/scenario_shifts", schemas.SCENARIO_SHIFTS, "scenario_shifts")


def shocked_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario applied to each curve's base curve, long."""
    s = DeskStages.from_folder(spark, data_dir)
    return shocks.shocked_curves_long(s.base.drop("as_of"), s.scenarios)


def shifted_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base curve beside its sigma-shocked curves, by maturity."""
    tables = InputTables(spark, data_dir)
    s = DeskStages(spark, tables)
    return shocks.shifted_curves(s.base.drop("as_of"), s.scenarios, tables.tenor_grid())


def save_factor_model(stages: DeskStages, folder: str) -> dict[str, DataFrame]:
    """Write the scaling, loadings and variance tables; return them as read back."""
    written = {}
    for name, df, schema in (
        ("scaling", stages.scaling, schemas.SCALING),
        ("loadings", stages.loadings, schemas.LOADINGS),
        ("explained_variance", stages.variance, schemas.VARIANCE),
    ):
        write_parquet(df, f"{folder}/{name}")
        written[name] = read_parquet_table(stages.spark, f"{folder}/{name}", schema, name)
    return written


def load_factor_model(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a stored factor model back with its declared schemas."""
    return {
        "scaling": read_parquet_table(spark, f"{folder}/scaling", schemas.SCALING, "scaling"),
        "loadings": read_parquet_table(spark, f"{folder}/loadings", schemas.LOADINGS, "loadings"),
        "explained_variance": read_parquet_table(spark, f"{folder}/explained_variance", schemas.VARIANCE, "explained_variance"),
    }


def factor_model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the factor model as Parquet tables and return the scaling table read back.

    Parquet keeps doubles bit for bit, so every value read back equals the
    value written.
    """
    stages = DeskStages.from_folder(spark, data_dir)
    folder = f"{new_run_folder(spark, 'factor_model')}/model"
    save_factor_model(stages, folder)
    return load_factor_model(spark, folder)["scaling"]


def write_calibration(stages: DeskStages, out: str) -> dict[str, DataFrame]:
    """Run calibration and write every stage table under ``out``, each read back.

    Stages are written in order, and each later stage reads its input from
    the written copy, so a failure stops the run at the failing stage.
    """
    tables = {"quotes": write_and_reload(stages.quotes, f"{out}/quotes", schemas.QUOTES, "quotes")}
    stages.panel = curves.align_tenors(tables["quotes"])
    tables["clean_history"] = write_and_reload(stages.clean_long, f"{out}/clean_history", schemas.CLEAN_HISTORY, "clean_history")
    tables["daily_changes"] = write_and_reload(stages.changes_long, f"{out}/daily_changes", schemas.DAILY_CHANGES, "daily_changes")
    tables.update(save_factor_model(stages, out))
    tables["factor_scores"] = write_and_reload(stages.scores, f"{out}/factor_scores", schemas.FACTOR_SCORES, "factor_scores")
    tables["shock_summary"] = write_and_reload(stages.summary, f"{out}/shock_summary", schemas.SHOCK_SUMMARY, "shock_summary")
    scen = shocks.scenario_table(tables["loadings"], tables["scaling"], tables["shock_summary"])
    tables["scenario_shifts"] = write_and_reload(scen, f"{out}/scenario_shifts", schemas.SCENARIO_SHIFTS, "scenario_shifts")
    return tables


def calibrate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration entry: raw quotes to clean history, model, statistics and scenario shifts."""
    stages = DeskStages.from_folder(spark, data_dir)
    return write_calibration(stages, new_run_folder(spark, "calibrate_factors"))["scenario_shifts"]


def curve_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of level moves for every pair of curves."""
    s = DeskStages.from_folder(spark, data_dir)
    levels = s.scored.select("curve_id", "obs_date", F.col("score_1").alias("score"))
    return comovement.curve_comovement(levels, s.model.count())

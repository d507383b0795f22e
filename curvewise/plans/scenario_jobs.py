"""Scenario P&L jobs, historical risk and the end-to-end runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise import schemas
from curvewise.operators import curves, history, scenarios, sensitivities, shocks, valuation
from curvewise.plans.book_jobs import write_position_checks
from curvewise.plans.factor_jobs import write_calibration
from curvewise.plans.stages import DeskStages
from curvewise.session import new_run_folder
from curvewise.sources import positions as position_source
from curvewise.sources.tables import InputTables, read_parquet_table, write_and_reload


def scenario_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every valid position under every scenario of its curve, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "scenario_pnl")
    return write_and_reload(stages.pnl, f"{out}/scenario_pnl", schemas.SCENARIO_PNL, "scenario_pnl")


def reprice_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New yield and value of every position under every scenario of its curve."""
    s = DeskStages.from_folder(spark, data_dir)
    return scenarios.reprice_positions(s.priced, s.shocked).select("position_id", "pc", "shock_type", "new_ytm", "new_price")


def attribute_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, convexity and residual split of every repriced position."""
    s = DeskStages.from_folder(spark, data_dir)
    return s.pnl.select("position_id", "pc", "shock_type", "total_pnl", "duration_pnl", "convexity_pnl", "residual_pnl")


def scenario_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded portfolio P&L per curve and scenario."""
    return scenarios.scenario_totals(DeskStages.from_folder(spark, data_dir).curve_cell_pnl)


def book_scenario_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L of each book under each factor shock across its curves."""
    return scenarios.book_scenario_totals(DeskStages.from_folder(spark, data_dir).book_cell_pnl)


def worst_scenario_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor shock that loses each book the most."""
    pnl = DeskStages.from_folder(spark, data_dir).book_cell_pnl
    return scenarios.worst_scenario_per_book(scenarios.book_scenario_totals(pnl))


def scenario_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position detail of the two-sigma level shock, rounded."""
    return scenarios.scenario_drilldown(DeskStages.from_folder(spark, data_dir).pnl)


def pnl_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level x slope sigma grid of added single-factor P&Ls, in thousands."""
    s = DeskStages.from_folder(spark, data_dir)
    return scenarios.pnl_grid(s.curve_cell_pnl, s.modelled_curves)


def key_scenario_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position and total P&L under the five key scenarios, in thousands."""
    s = DeskStages.from_folder(spark, data_dir)
    return scenarios.key_scenario_attribution(s.pnl, s.modelled_curves)


def joint_shock_grid_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full repricing under combined level and slope sigma shocks, in thousands."""
    s = DeskStages.from_folder(spark, data_dir)
    return scenarios.joint_shock_grid_pnl(s.priced, s.base.drop("as_of"), s.scenarios)


def scenario_pnl_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario P&L per currency of the positions' curves."""
    tables = InputTables(spark, data_dir)
    s = DeskStages(spark, tables)
    return scenarios.scenario_pnl_by_currency(s.curve_cell_pnl, tables.curves())


def historical_shift_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book P&L per curve and past date under that date's actual curve move."""
    return history.daily_rows(DeskStages.from_folder(spark, data_dir).shift_histories)


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day 99% historical VaR and worst day per book and curve."""
    return history.historical_var(DeskStages.from_folder(spark, data_dir).shift_histories)


def approx_historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based one-day 99% historical VaR per book and curve."""
    return history.approx_historical_var(DeskStages.from_folder(spark, data_dir).shift_histories)


def stressed_historical_var(spark: SparkSession, data_dir: str, first: str = "2022-03-16",
                            last: str = "2023-03-15") -> DataFrame:
    """Historical VaR per book and curve over the change dates of a stress window, both ends included."""
    s = DeskStages.from_folder(spark, data_dir)
    window = s.changes.where(F.col("obs_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return history.historical_var(history.historical_shift_histories(s.priced, s.base, window))


def scenario_pnl_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each book's scenario P&L duration and convexity explain."""
    totals = scenarios.book_scenario_totals(DeskStages.from_folder(spark, data_dir).book_cell_pnl)
    return scenarios.scenario_pnl_explain(totals)


def factor_dv01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's P&L for a one-sigma move of each factor, from key-rate sensitivities."""
    s = DeskStages.from_folder(spark, data_dir)
    return sensitivities.factor_dv01(s.book_key_rates, s.scenarios)


def delta_normal_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day 99% parametric VaR per book and curve."""
    s = DeskStages.from_folder(spark, data_dir)
    return sensitivities.delta_normal_var(s.book_key_rates, s.changes)


def revalue(tables: InputTables, clean_history: DataFrame, scenario_shifts: DataFrame, out: str) -> DataFrame:
    """Valuation from stored clean history and scenario shifts; writes base curves, book and P&L.

    Returns the scenario P&L as written. Each stage reads the previous
    stage's written table.
    """
    base_wide = curves.latest_wide(curves.long_to_wide(clean_history))
    base = write_and_reload(curves.base_curve_long(base_wide), f"{out}/base_curves", schemas.BASE_CURVES, "base_curves")
    base_wide = curves.long_to_wide(base, keys=("curve_id", "as_of"))
    current = position_source.current_positions(tables.positions(), position_source.VALUATION_COLUMNS)
    checked = valuation.check_positions(current, base_wide.select("curve_id"))
    valid = valuation.valid_positions(write_position_checks(checked, out))
    book = write_and_reload(
        valuation.priced_book(valuation.price_positions(valid, base_wide.drop("as_of"))),
        f"{out}/priced_book", schemas.PRICED_BOOK, "priced_book",
    )
    shocked = shocks.shocked_wide(base_wide.drop("as_of"), scenario_shifts)
    return write_and_reload(scenarios.scenario_pnl(book, shocked), f"{out}/scenario_pnl", schemas.SCENARIO_PNL, "scenario_pnl")


def read_stage_tables(spark: SparkSession, stage_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean history and scenario shifts of an earlier calibration, schema-checked.

    A missing table or a schema mismatch fails here, before anything is written.
    """
    clean = read_parquet_table(spark, f"{stage_dir}/clean_history", schemas.CLEAN_HISTORY, "clean_history")
    shifts = read_parquet_table(spark, f"{stage_dir}/scenario_shifts", schemas.SCENARIO_SHIFTS, "scenario_shifts")
    return clean, shifts


def revalue_from_stage_tables(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Valuation entry from the stage tables of an earlier calibration.

    Without ``stage_dir`` a calibration of ``data_dir`` is run first into a
    run folder of its own, and valuation reads its written tables.
    """
    tables = InputTables(spark, data_dir)
    if stage_dir is None:
        stage_dir = new_run_folder(spark, "calibration")
        write_calibration(DeskStages(spark, tables), stage_dir)
    clean, shifts = read_stage_tables(spark, stage_dir)
    return revalue(tables, clean, shifts, new_run_folder(spark, "revaluation"))


def risk_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """End to end: raw quotes and positions in; every stage table written under ``out``.

    Stages run in order and each reads the previous one's written table, so a
    failing stage stops the run before any later stage. A rerun starts again
    from the raw input and overwrites every table.
    """
    out = out or new_run_folder(spark, "risk_report")
    tables = InputTables(spark, data_dir)
    calibration = write_calibration(DeskStages(spark, tables), out)
    return revalue(tables, calibration["clean_history"], calibration["scenario_shifts"], out)

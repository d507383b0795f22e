"""Jobs over positions: current versions, checks, pricing and risk of the book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise import schemas
from curvewise.operators import curves, history, reports, valuation
from curvewise.plans.stages import DeskStages
from curvewise.session import new_run_folder
from curvewise.sources import positions as position_source
from curvewise.sources.tables import InputTables, write_and_reload


def current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every position."""
    return position_source.current_positions(InputTables(spark, data_dir).positions())


def write_position_checks(checked: DataFrame, out: str) -> DataFrame:
    """Write the checked positions in one pass and continue from the written copy.

    ``position_checks/valid=true`` holds the positions to value and ``valid=false`` the quarantined ones with their
    reasons, so a reader of either never opens the other.
    """
    path = f"{out}/position_checks"
    checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("valid").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path)


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current position: can it be valued, and if not, why."""
    tables = InputTables(spark, data_dir)
    stages = DeskStages(spark, tables)
    current = position_source.current_positions(tables.positions())
    checked = valuation.check_positions(current, stages.base.select("curve_id"))
    written = write_position_checks(checked, new_run_folder(spark, "validate_positions"))
    return written.select("position_id", "valid", "reasons")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current positions with a NULL or unknown book, or an unknown curve."""
    tables = InputTables(spark, data_dir)
    current = position_source.current_positions(tables.positions(), ("position_id", "book_id", "curve_id", "updated_at"))
    return reports.orphan_references(current, tables.books(), tables.curves())


def interpolate_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield of every valid position at its maturity on its base curve."""
    s = DeskStages.from_folder(spark, data_dir)
    return valuation.interpolate_yields(s.valid_positions, s.base.drop("as_of"))


def price_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-coupon bond price of every valid position at its yield."""
    return DeskStages.from_folder(spark, data_dir).priced.select("position_id", "ytm", "bond_price")


def value_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPV of receive-fixed swaps: fixed leg minus notional."""
    priced = DeskStages.from_folder(spark, data_dir).priced
    return priced.where(F.col("type") == "swap").select("position_id", (F.col("bond_price") - F.col("notional")).alias("npv"))


def price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priced book on each curve's base curve, written and returned."""
    stages = DeskStages.from_folder(spark, data_dir)
    out = new_run_folder(spark, "price_book")
    return write_and_reload(valuation.priced_book(stages.priced), f"{out}/priced_book", schemas.PRICED_BOOK, "priced_book")


def position_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modified duration of every valid position."""
    return DeskStages.from_folder(spark, data_dir).priced.select("position_id", "modified_duration")


def position_convexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite-difference convexity of every valid position."""
    return DeskStages.from_folder(spark, data_dir).priced.select("position_id", "convexity")


def position_dv01(spark: SparkSession, data_dir: str) -> DataFrame:
    """DV01 of every valid position."""
    return DeskStages.from_folder(spark, data_dir).priced.select("position_id", "dv01")


def portfolio_dv01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total DV01 and position count per book."""
    return valuation.portfolio_dv01(DeskStages.from_folder(spark, data_dir).priced)


def top_dv01_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest-DV01 positions of each book."""
    return valuation.top_dv01_positions(DeskStages.from_folder(spark, data_dir).priced)


def dv01_by_tenor_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """DV01 per book, curve and maturity bucket."""
    return valuation.dv01_by_tenor_bucket(DeskStages.from_folder(spark, data_dir).priced)


def key_rate_dv01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value change of each position for a one basis point rise of each base-curve tenor."""
    s = DeskStages.from_folder(spark, data_dir)
    return valuation.key_rate_dv01(s.priced, s.base)


def book_key_rate_dv01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-rate value changes per book, curve and tenor."""
    s = DeskStages.from_folder(spark, data_dir)
    return s.book_key_rates


def book_dv01_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """DV01 of each book's current positions at every month end of its curves."""
    s = DeskStages.from_folder(spark, data_dir)
    return history.book_dv01_history(s.valid_positions, curves.month_end_dates(s.clean))

"""The desk's stages, built once per run from one folder of input tables.

Each stage is a lazy DataFrame built on first use. The clean history and the
fitted model feed many later stages, so they are checkpointed (written to the
session's checkpoint folder and re-read): later stages, and any executor that
must recompute a lost partition, start from that copy instead of the raw feed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from curvewise.operators import curves, factors, history, reports, scenarios, shocks, valuation
from curvewise.session import checkpoint_root
from curvewise.sources import positions as position_source
from curvewise.sources import quotes as quote_source
from curvewise.sources.tables import InputTables, stored


class DeskStages:
    """Lazily built stage tables of one run over one folder of inputs."""

    def __init__(self, spark: SparkSession, tables: InputTables, cut_lineage: bool = True):
        self.spark = spark
        self.tables = tables
        self.cut_lineage = cut_lineage

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cut_lineage: bool = True) -> DeskStages:
        return cls(spark, InputTables(spark, folder), cut_lineage)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the checkpoint folder and continue from the copy.

        The frame is persisted first: writing a reliable checkpoint runs a
        second job over the same data, which then reads the persisted blocks
        instead of recomputing them.
        """
        if not self.cut_lineage:
            return df
        checkpoint_root(self.spark)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        cut = kept.checkpoint(eager=True)
        kept.unpersist()
        return cut

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as a Parquet table of this run, for what several steps read."""
        return stored(df, name) if self.cut_lineage else df

    # Quotes and curves.

    @cached_property
    def raw_quotes(self) -> DataFrame:
        return self.tables.rate_quotes()

    @cached_property
    def quotes(self) -> DataFrame:
        return quote_source.load_quotes(self.raw_quotes)

    @cached_property
    def panel(self) -> DataFrame:
        return curves.align_raw_quotes(self.raw_quotes)

    @cached_property
    def clean(self) -> DataFrame:
        return self._cut(curves.clean_wide(self.panel))

    @cached_property
    def clean_long(self) -> DataFrame:
        return curves.clean_long(self.clean)

    @cached_property
    def base(self) -> DataFrame:
        return curves.latest_wide(self.clean)

    @cached_property
    def changes(self) -> DataFrame:
        return curves.daily_changes_wide(self.clean)

    @cached_property
    def changes_long(self) -> DataFrame:
        return curves.daily_changes_long(self.changes)

    # Factor model.

    @cached_property
    def std(self) -> DataFrame:
        return factors.standardize(self.changes)

    @cached_property
    def corr(self) -> DataFrame:
        return factors.correlations(self.std)

    @cached_property
    def model(self) -> DataFrame:
        return self._cut(factors.fit_factors(self.corr))

    @cached_property
    def scaling(self) -> DataFrame:
        return factors.scaling_long(self.std)

    @cached_property
    def loadings(self) -> DataFrame:
        return factors.loadings_long(self.model)

    @cached_property
    def variance(self) -> DataFrame:
        return factors.explained_variance(self.model)

    @cached_property
    def scored(self) -> DataFrame:
        return factors.factor_scores_wide(self.std, self.model)

    @cached_property
    def scores(self) -> DataFrame:
        return factors.scores_long(self.scored)

    @cached_property
    def summary(self) -> DataFrame:
        return shocks.shock_summary(self.scores)

    @cached_property
    def scenarios(self) -> DataFrame:
        return shocks.scenario_table(self.loadings, self.scaling, self.summary)

    @cached_property
    def modelled_curves(self) -> DataFrame:
        return self.model.select("curve_id")

    @cached_property
    def shocked(self) -> DataFrame:
        return self._stored(shocks.shocked_wide(self.base.drop("as_of"), self.scenarios), "shocked_curves")

    # Positions and valuation.

    @cached_property
    def current_positions(self) -> DataFrame:
        return position_source.current_positions(self.tables.positions(), position_source.VALUATION_COLUMNS)

    @cached_property
    def checked_positions(self) -> DataFrame:
        return valuation.check_positions(self.current_positions, self.base.select("curve_id"))

    @cached_property
    def valid_positions(self) -> DataFrame:
        return valuation.valid_positions(self.checked_positions)

    @cached_property
    def priced(self) -> DataFrame:
        # Not kept: each reader then computes only the columns it needs, and nothing stays on the executors.
        return valuation.price_positions(self.valid_positions, self.base.drop("as_of"))

    @cached_property
    def pnl(self) -> DataFrame:
        return scenarios.scenario_pnl(self.priced, self.shocked)

    @cached_property
    def curve_cell_pnl(self) -> DataFrame:
        """Scenario P&L for sums over whole curves."""
        return scenarios.scenario_cell_pnl(self.priced, self.shocked)

    @cached_property
    def book_cell_pnl(self) -> DataFrame:
        """Scenario P&L for sums over books."""
        return scenarios.scenario_cell_pnl(self.priced, self.shocked, ("book_id",))

    @cached_property
    def book_key_rates(self) -> DataFrame:
        return valuation.book_key_rate_dv01(self.priced, self.base)

    @cached_property
    def shift_histories(self) -> DataFrame:
        return history.historical_shift_histories(self.priced, self.base, self.changes)

    # Reports.

    @cached_property
    def cleaning_flags(self) -> DataFrame:
        return curves.cleaning_flags(self.panel)

    @cached_property
    def events_in_range(self) -> DataFrame:
        return reports.events_in_range(self.clean, self.tables.market_events())


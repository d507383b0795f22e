"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from curvewise.plans.stages import DeskStages


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_valuation_has_no_python_and_no_curve_shuffle_of_positions(spark, sf01):
    s = DeskStages.from_folder(spark, sf01)
    plan = _plan(s.priced)
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    scans = [line for line in plan.splitlines() if "positions.parquet" in line or "position_id#" in line and "FileScan" in line]
    assert scans and all("instrument" not in line for line in scans)


def test_scenario_fan_out_is_a_broadcast_join(spark, sf01):
    from curvewise.operators import scenarios

    s = DeskStages.from_folder(spark, sf01)
    # Checkpointed inputs, so the plan shows the fan-out join alone.
    shocked = s.shocked.checkpoint(eager=True)
    priced = s.priced.checkpoint(eager=True)
    plan = _plan(scenarios.scenario_pnl(priced, shocked))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert not any(e.startswith("curve_id") and "position_id" in e for e in exchanges)


def test_positions_are_shuffled_once_on_their_way_to_scenarios(spark, sf01):
    plan = _plan_of_rows(DeskStages.from_folder(spark, sf01).pnl).split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(position_id", plan)) == 1


def test_curve_windows_are_partitioned_by_curve(spark, sf01):
    s = DeskStages(spark, DeskStages.from_folder(spark, sf01).tables, cut_lineage=False)
    plan = _plan(s.std)
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows and all("curve_id" in w for w in windows)


def test_quote_scan_pushes_the_grid_filter(spark, sf01):
    s = DeskStages(spark, DeskStages.from_folder(spark, sf01).tables, cut_lineage=False)
    plan = _plan(s.panel)
    assert "PushedFilters: [In(tenor," in plan
    assert "source_file" not in re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)


def test_factor_chain_reuses_one_curve_partitioning(spark, sf01):
    s = DeskStages.from_folder(spark, sf01)
    plan = _plan(s.summary)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^,)]*)", plan)
    assert len(shuffles) == 1 and shuffles[0].startswith("curve_id")


def test_dv01_needs_no_duration_and_pricing_is_compiled(spark, sf01):
    s = DeskStages.from_folder(spark, sf01)
    assert "EXPM1" in _plan_of_rows(s.priced.select("modified_duration"))
    assert "EXPM1" not in _plan_of_rows(s.priced.select("position_id", "dv01"))
    final = _plan_of_rows(s.priced).split("== Initial Plan ==")[0]
    pricing = [line for line in final.splitlines() if "EXPM1" in line]
    assert pricing and all(re.match(r"[\s:+-]*\*\(\d+\) Project", line) for line in pricing)


def _plan_of_rows(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()

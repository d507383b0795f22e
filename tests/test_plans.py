import os

import pytest
from pyspark.sql import functions as F

from curvewise import schemas
from curvewise.plans import curve_jobs, factor_jobs, scenario_jobs
from curvewise.sources.tables import SchemaMismatchError
from tests.helpers import assert_frames_close

PNL_KEY = ("position_id", "pc", "shock_type")


def _same(a, b):
    cols = sorted(b.columns)
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and b.select(cols).exceptAll(a.select(cols)).count() == 0


def test_risk_report_writes_every_stage_and_reruns_cleanly(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    first = scenario_jobs.risk_report(spark, sf001, out)
    n = first.count()
    assert n > 0
    for table in ("quotes", "clean_history", "daily_changes", "factor_scores", "scaling", "loadings", "explained_variance",
                  "shock_summary", "scenario_shifts", "base_curves", "priced_book", "scenario_pnl",
                  "position_checks/valid=true", "position_checks/valid=false"):
        assert os.path.isdir(os.path.join(out, table)), table
    again = scenario_jobs.risk_report(spark, sf001, out)
    assert again.count() == n
    assert_frames_close(again, scenario_jobs.scenario_pnl(spark, sf001), PNL_KEY, rtol=1e-9, atol=1e-6)


def test_revaluation_reads_declared_stage_tables(spark, sf001, scratch_dir):
    stage = os.path.join(scratch_dir, "stage")
    factor_jobs.write_calibration(__import__("curvewise.plans.stages", fromlist=["DeskStages"]).DeskStages.from_folder(spark, sf001), stage)
    got = scenario_jobs.revalue_from_stage_tables(spark, sf001, stage)
    assert_frames_close(got, scenario_jobs.scenario_pnl(spark, sf001), PNL_KEY, rtol=1e-9, atol=1e-6)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scenario_jobs.revalue_from_stage_tables(spark, sf001, os.path.join(scratch_dir, "missing"))
    bad = os.path.join(scratch_dir, "bad")
    spark.read.parquet(os.path.join(stage, "clean_history")).withColumn("yield_pct", F.col("yield_pct").cast("string")).write.parquet(os.path.join(bad, "clean_history"))
    spark.read.parquet(os.path.join(stage, "scenario_shifts")).write.parquet(os.path.join(bad, "scenario_shifts"))
    with pytest.raises(SchemaMismatchError):
        scenario_jobs.revalue_from_stage_tables(spark, sf001, bad)


def test_factor_model_round_trip_is_lossless(spark, sf001, scratch_dir):
    from curvewise.plans.stages import DeskStages

    stages = DeskStages.from_folder(spark, sf001)
    folder = os.path.join(scratch_dir, "model")
    written = factor_jobs.save_factor_model(stages, folder)
    back = factor_jobs.load_factor_model(spark, folder)
    assert _same(back["scaling"], stages.scaling)
    assert _same(back["loadings"], stages.loadings)
    assert _same(back["explained_variance"], stages.variance)
    assert set(written) == set(back)


def test_wide_csv_export_round_trips(spark, sf001):
    from curvewise.plans.stages import DeskStages

    got = curve_jobs.wide_clean_history(spark, sf001)
    assert got.schema == schemas.WIDE_CURVE
    assert _same(got, DeskStages.from_folder(spark, sf001).clean)


def test_position_checks_are_written_once_and_apart(spark, scratch_dir):
    from curvewise.plans.book_jobs import write_position_checks

    rows = [(1, True, []), (2, False, ["no_curve"]), (3, True, [])]
    checked = spark.createDataFrame(rows, "position_id bigint, valid boolean, reasons array<string>")
    assert _same(write_position_checks(checked, scratch_dir), checked)
    only_bad = checked.where("not valid")
    assert _same(write_position_checks(only_bad, scratch_dir), only_bad)
    assert write_position_checks(checked.where("false"), scratch_dir).isEmpty()

"""Both review phases as restartable runs, and refusal of unsafe targets."""

from __future__ import annotations

import pytest

from idrecon.plans import review as phases
from idrecon.sources.snapshots import UnsafeTargetError, refuse_inputs, write_snapshot


class Stop(RuntimeError):
    pass


def counts(df):
    return {r.report: r.row_count for r in df.collect()}


def test_interrupted_run_ends_like_an_uninterrupted_one(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    full = counts(phases.run_full_review(spark, folder, scratch, "whole"))
    assert set(full) == set(phases.PHASE_ONE_REPORTS + phases.PHASE_TWO_REPORTS)

    seen = []

    def stop_after_master(name, count):
        seen.append(name)
        if name == "account_master":
            raise Stop(name)

    with pytest.raises(Stop):
        phases.run_full_review(spark, folder, scratch, "again", on_step=stop_after_master)
    run = phases.ReviewRun(spark, scratch, "again", folder)
    pending = [r for r in phases.PHASE_ONE_REPORTS if r not in run.completed()][0]
    # Leave a partial output where the next report goes.
    run.read("reports", "account_master").limit(2).write.mode("overwrite").parquet(run.table_path("reports", pending))
    resumed = counts(phases.run_full_review(spark, folder, scratch, "again"))
    assert resumed == full
    for report in full:
        whole = spark.read.parquet(f"{scratch}/run=whole/reports/{report}")
        again = run.read("reports", report)
        assert whole.exceptAll(again).count() == 0 and again.exceptAll(whole).count() == 0


def test_targets_overlapping_inputs_are_refused(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    with pytest.raises(UnsafeTargetError):
        refuse_inputs(f"{folder}/roster.parquet", [f"{folder}/roster.parquet"])
    with pytest.raises(UnsafeTargetError):
        refuse_inputs(folder, [f"file:{folder}/roster.parquet/"])
    with pytest.raises(UnsafeTargetError):
        phases.ReviewRun(spark, folder, "x", folder)
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(UnsafeTargetError):
        write_snapshot(df, folder, "roster.parquet", inputs=[f"{folder}/roster.parquet"])
    path = write_snapshot(df, scratch, "t")
    assert spark.read.parquet(path).count() == 1

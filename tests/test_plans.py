"""Physical plans: preparation stays in the JVM and scans read only needed columns."""

from __future__ import annotations

from binscope.plans import campaign_jobs
from binscope.plans.campaign_jobs import feature_matrix


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_matrix_has_no_python_udf(spark, small_dir):
    plan = _plan(feature_matrix(spark, small_dir).df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned(spark, small_dir):
    plan = _plan(campaign_jobs.campaign_labels(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "blurb" not in scan and "category" not in scan
    assert "state" in scan
    assert "PushedFilters: [In(state" in scan or "In(state" in scan


def test_pledge_ratio_reads_three_columns(spark, small_dir):
    plan = _plan(campaign_jobs.pledge_per_backer(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<campaign_id:bigint,source_file:string,row_no:bigint,backers_count:bigint,usd_pledged:double>" in scan

"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

import os

from larder.__main__ import jobs


def test_jobs_are_discovered():
    found = jobs()
    for name in ("dashboard_summary", "customer_features", "etl_run", "logreg_workflow", "schema_conformance"):
        assert name in found


def test_job_result_can_be_written(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    jobs()["dashboard_summary"](spark, small_dir).write.parquet(out)
    assert spark.read.parquet(out).count() == 1

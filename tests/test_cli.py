"""The command-line entry finds every job and runs one."""

from __future__ import annotations

import os

from supportlens.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"curate_messages", "raw_to_predictions", "stream_predict_requests", "conversation_threads"} <= set(jobs)
    assert len(jobs) >= 60


def test_runs_a_job(spark, small_dir, scratch):
    out = os.path.join(scratch, "brands")
    assert main(["detect_brand_authors", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0

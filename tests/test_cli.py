"""The command line lists the jobs and runs one over a table folder."""

from __future__ import annotations

import os

from cabstar.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"trips_by_hour", "quality_report", "ingest_new_files"} <= set(listed)


def test_runs_a_job_to_parquet(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "nulls")
    assert main(["run", "check_not_null", "--tables", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 20

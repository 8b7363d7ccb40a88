"""Run folders live under the session's shared work folder, one new folder per run."""

from __future__ import annotations

from pitwall.session import run_dir, work_root


def test_run_folders_are_unique_and_under_the_work_root(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "some_job"), run_dir(spark, "some_job")
    assert a != b and a.startswith(f"{root}/pitwall/some_job/") and b.startswith(f"{root}/pitwall/some_job/")

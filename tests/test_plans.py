"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import os

from pitwall.operators import curated, flatten
from pitwall.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_row_per_key_limits_before_the_shuffle(spark):
    root = os.path.join(data_dir(), "sf0.001")
    fact = curated.fact_results(flatten.race_results(jobs._raw(spark, root)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(fact)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2, plan


def test_scans_read_only_needed_columns(spark):
    root = os.path.join(data_dir(), "sf0.001")
    plan = _plan(jobs.ingest_volume_by_day(spark, root))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "source_url" not in read_schema and "races" in read_schema


def test_values_of_a_payload_are_computed_before_its_results_are_unnested(spark):
    plan = _plan(flatten.race_results(jobs._raw(spark, os.path.join(data_dir(), "sf0.001"))))
    assert "try_to_date" not in plan[:plan.index("Generate")] and "try_to_date" in plan


STREAMING_OR_WRITING = {"ingest_landing_files", "stream_landing_to_results", "ingest_track_type_files",
                        "stream_fan_out", "upsert_fact_results", "upsert_dim_drivers", "run_incremental",
                        "full_refresh", "quarantine_bad_payloads", "driver_track_type_summary",
                        "compact_payload_history", "refresh_touched_summaries"}
# Field names in any case are beyond the built-in JSON parser.
WITH_PYTHON = {"recover_misread_results"}


def test_result_unnesting_reads_only_used_leaves(spark):
    root = os.path.join(data_dir(), "sf0.001")
    plan = _plan(jobs.fact_race_results(spark, root))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("birthday", "nationality", "teamName", "lapRecord", "retired"):
        assert unused not in read_schema, unused


def test_reload_corrections_shares_one_chunk_exchange(spark):
    root = os.path.join(data_dir(), "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.reload_corrections(spark, root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_bodies_are_mended_once(spark):
    plan = _plan(jobs.recover_misread_results(spark, os.path.join(data_dir(), "sf0.001")))
    assert plan.split("Initial Plan")[-1].count("ArrowEvalPython [") == 1 or plan.count("ArrowEvalPython [") == 1

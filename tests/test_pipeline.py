"""The scheduled run and full refresh over a warehouse folder."""

from __future__ import annotations

import json
import os
import tempfile

from pitwall import schemas
from pitwall.plans import pipeline
from pitwall.streaming.sinks import read_file_records
from tests.builders import GOLDEN_LOOKUP, golden_payloads

PAYLOAD_KEYS = [f.name for f in schemas.PAYLOAD.fields]


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_incremental_runs_and_full_refresh(spark):
    work = tempfile.mkdtemp(prefix="pitwall-pipeline-")
    landing, lookup_dir, wh = (os.path.join(work, n) for n in ("landing", "lookup", "warehouse"))
    os.makedirs(landing)
    os.makedirs(lookup_dir)
    payloads = golden_payloads()
    for i, p in enumerate(payloads[:2], start=1):
        _write(landing, f"{p['season']}_{i}_{1000 + i}.json", json.dumps({k: p[k] for k in PAYLOAD_KEYS}))
    _write(lookup_dir, "a_initial_load.csv", GOLDEN_LOOKUP[0][2])
    kwargs = dict(landing=lambda: read_file_records(spark, landing, glob="*.json"),
                  lookup_files=lambda: read_file_records(spark, lookup_dir, glob="*.csv", body_col="content"),
                  base_url="https://api.example.test")

    first = {r.dataset: r.rows for r in pipeline.run_incremental(spark, wh, **kwargs).collect()}
    assert first["raw_race"] == 2 and first["race_results_unnested"] == 6 and first["fact_race_results"] == 6

    for i, p in enumerate(payloads[2:], start=3):
        _write(landing, f"{p['season']}_{i}_{1000 + i}.json", json.dumps({k: p[k] for k in PAYLOAD_KEYS}))
    _write(lookup_dir, "a_incremental_load_001.csv", GOLDEN_LOOKUP[1][2])
    second = {r.dataset: r.rows for r in pipeline.run_incremental(spark, wh, **kwargs).collect()}
    assert second["raw_race"] == 4 and second["race_results_unnested"] == 9
    assert second["circuit_track_type"] == 3
    assert (second["fact_race_results"], second["dim_drivers"], second["dim_teams"], second["dim_circuits"]) == (7, 3, 2, 2)
    assert second["driver_performance_summary"] == 5 and second["team_performance_summary"] == 2

    again = {r.dataset: r.rows for r in pipeline.run_incremental(spark, wh, **kwargs).collect()}
    assert again == second                                   # nothing new: nothing added
    before = {n: _content(pipeline.Warehouse(spark, wh).read_view(n)) for n in CONTENT_VIEWS}

    refreshed = pipeline.full_refresh(spark, wh, datasets=["raw_race"], **kwargs).collect()
    assert {r.dataset: r.rows for r in refreshed} == second  # rebuilt from retained files, same result
    gens = {r.dataset: r.generation for r in refreshed}
    assert gens["raw_race"] == 1 and gens["race_results_unnested"] == 1 and gens["circuit_track_type"] == 0
    after = {n: _content(pipeline.Warehouse(spark, wh).read_view(n)) for n in CONTENT_VIEWS}
    assert after == before                                   # same rows apart from run timestamps


CONTENT_VIEWS = ["fact_race_results", "dim_drivers", "dim_teams", "dim_circuits", "driver_performance_summary",
                 "team_performance_summary", "circuit_summary"]


def _content(df):
    keep = [c for c in df.columns if c not in ("refreshed_at", "load_date_time")]
    return sorted(map(tuple, df.select(*keep).collect()), key=repr)


def test_first_run_before_any_file_landed(spark):
    work = tempfile.mkdtemp(prefix="pitwall-empty-")
    landing, lookup_dir = os.path.join(work, "landing"), os.path.join(work, "lookup")
    counts = pipeline.run_incremental(
        spark, os.path.join(work, "warehouse"),
        landing=lambda: read_file_records(spark, landing, glob="*.json"),
        lookup_files=lambda: read_file_records(spark, lookup_dir, glob="*.csv", body_col="content"),
        base_url="https://api.example.test").collect()
    assert len(counts) == 13 and all(r.rows == 0 for r in counts)
    assert os.path.isdir(landing) and os.path.isdir(lookup_dir)


def test_validate_builds_every_dataset_without_running(spark):
    work = tempfile.mkdtemp(prefix="pitwall-validate-")
    landing, lookup_dir = os.path.join(work, "landing"), os.path.join(work, "lookup")
    got = pipeline.validate(
        spark,
        landing=lambda: read_file_records(spark, landing, glob="*.json"),
        lookup_files=lambda: read_file_records(spark, lookup_dir, glob="*.csv", body_col="content"),
        base_url="https://api.example.test")
    assert set(got) == set(pipeline.DATASETS)
    assert "refreshed_at:timestamp" in got["fact_race_results"]
    assert not os.path.exists(os.path.join(work, "warehouse"))

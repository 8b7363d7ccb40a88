"""Jobs with no reference SQL, checked on the stored tables against exact or brute-force versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators import flatten
from pitwall.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def test_landing_stream_equals_flattened_ingest(spark, root):
    streamed = jobs.stream_landing_to_results(spark, root).drop("load_date_time")
    ingested = flatten.race_results(jobs.ingest_landing_files(spark, root)).drop("load_date_time")
    assert streamed.count() == ingested.count()
    assert streamed.exceptAll(ingested).count() == 0 and ingested.exceptAll(streamed).count() == 0


def _within(approx: int, exact: int) -> bool:
    return approx == exact if exact <= 100 else abs(approx - exact) <= 0.05 * exact


def test_approx_team_counts(spark, root):
    exact = {r.team_id: (r.races_entered, r.drivers_used) for r in jobs.team_performance_summary(spark, root).collect()}
    approx = {r.team_id: (r.approx_races_entered, r.approx_drivers_used)
              for r in jobs.approx_team_drivers_used(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(_within(a, e) for k in exact for a, e in zip(approx[k], exact[k]))


def test_approx_circuit_counts(spark, root):
    fact = jobs.fact_race_results(spark, root).where(F.col("circuit_id").isNotNull())
    exact = {r.circuit_id: (r.r, r.d) for r in fact.groupBy("circuit_id").agg(
        F.count_distinct("race_id").alias("r"), F.count_distinct("driver_id").alias("d")).collect()}
    approx = {r.circuit_id: (r.approx_races, r.approx_drivers) for r in jobs.approx_circuit_races_held(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(_within(a, e) for k in exact for a, e in zip(approx[k], exact[k]))


def test_approx_median_rank(spark, root):
    from pitwall.operators.summaries import with_pos

    fact = with_pos(jobs.fact_race_results(spark, root)).where(F.col("pos").isNotNull())
    values = {}
    for r in fact.select("season_year", "driver_id", "team_id", "pos").collect():
        values.setdefault((r.season_year, r.driver_id, r.team_id), []).append(r.pos)
    for r in jobs.approx_median_finish_position(spark, root).collect():
        key = (r.season_year, r.driver_id, r.team_id)
        if key not in values:
            assert r.median_position is None and r.positions == 0
            continue
        v = sorted(values[key])
        n = len(v)
        assert r.positions == n
        target = -(-n // 2)
        tol = max(1, int(0.01 * n))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.median_position]
        assert any(abs(k - target) <= tol for k in ranks), (key, v, r.median_position)

"""Stored summaries after each arrival against summaries computed from everything at once."""

from __future__ import annotations

import tempfile

import pytest

from pitwall.operators import curated, flatten, lookup, summaries
from pitwall.plans.summary_store import SUMMARIES, SummaryStore
from tests.builders import GOLDEN_LOOKUP, golden_payloads, lookup_files_df, payload, raw_df, result


@pytest.fixture(scope="module", autouse=True)
def few_buckets(spark):
    spark.conf.set("spark.pitwall.mergeBuckets", "4")
    yield
    spark.conf.unset("spark.pitwall.mergeBuckets")


def content(df):
    return sorted(map(tuple, df.drop("refreshed_at").collect()), key=repr)


def recomputed(raw, files) -> dict:
    fact = curated.fact_results(flatten.race_results(raw))
    drivers, teams = curated.dim_drivers(flatten.race_drivers(raw)), curated.dim_teams(flatten.race_teams(raw))
    circuits = curated.dim_circuits(flatten.race_circuits(raw), lookup.latest_track_type(lookup.track_type_rows(files)))
    return {"driver_performance_summary": content(summaries.driver_summary(fact, drivers, teams)),
            "team_performance_summary": content(summaries.team_summary(fact, teams)),
            "circuit_summary": content(summaries.circuit_summary(fact, circuits))}


def test_each_arrival_equals_recomputation(spark):
    payloads = golden_payloads()
    # Ben's only result for red in r2 becomes one for blue, and a new race renames the blue team.
    moved = payload(9, 2024, "r2", "2024-03-09", "beta", "1:28.0", [result("ben", "Ben", "blue", "2", 18.0)])
    renamed = payload(10, 2025, "r5", "2025-03-02", "gamma", None, [result("dee", "Dee", "blue", "1", 25.0)])
    renamed["races"]["results"][0]["team"]["teamName"] = "Blue Racing"
    files = [lookup_files_df(spark, GOLDEN_LOOKUP[:1]), lookup_files_df(spark, GOLDEN_LOOKUP[1:])]
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="pitwall-store-"))
    store.add_track_types(files[0], run=2)
    seen = []
    for run, arrival in ((0, payloads[:3]), (1, [moved]), (3, payloads[3:]), (5, [renamed])):
        seen += arrival
        store.add_payloads(raw_df(spark, arrival), run)
        assert {n: content(store.summary(n)) for n in SUMMARIES} == recomputed(raw_df(spark, seen), files[0])
        if run == 1:
            changes = {tuple(r)[:5]: r.change for r in store.report(1).collect()}
            assert changes[("driver_performance_summary", 2024, "ben", "blue", None)] == "added"
            assert changes[("driver_performance_summary", 2024, "ben", "red", None)] == "changed"
            assert changes[("driver_performance_summary", 2024, "ana", "red", None)] == "unchanged"
            assert changes[("team_performance_summary", None, None, "red", None)] == "changed"
            assert changes[("circuit_summary", None, None, None, "alpha")] == "unchanged"
    stamps = {n: sorted(map(tuple, store.table(n).collect()), key=repr) for n in SUMMARIES}
    store.add_payloads(raw_df(spark, [renamed]), run=5)  # the same run once more, as after a failure
    assert {n: sorted(map(tuple, store.table(n).collect()), key=repr) for n in SUMMARIES} == stamps
    store.add_track_types(files[1], run=4)
    assert content(store.summary("circuit_summary")) == recomputed(raw_df(spark, seen), files[0].unionByName(files[1]))["circuit_summary"]
    assert {r.circuit_id: r.change for r in store.report(4).where("dataset = 'circuit_summary'").collect()} == {
        "alpha": "changed", "beta": "unchanged", "gamma": "unchanged"}


def test_a_group_that_loses_its_last_result_is_removed_and_can_return(spark):
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="pitwall-store-"))
    expected = [("red", "added", None), ("blue", "added", "removed"), ("red", "added", "removed")]
    for run, (team, here, other) in enumerate(expected):
        store.add_payloads(raw_df(spark, [payload(run, 2024, "r1", "2024-03-02", "alpha", None, [
            result("ana", "Ana", team, "1", 25.0)])]), run)
        got = {r.team_id: (r.change, r.races) for r in store.report(run).where("dataset = 'team_performance_summary'").collect()}
        assert got == {team: (here, 1)} | ({} if other is None else {"blue" if team == "red" else "red": (other, None)})
        assert [r.team_id for r in store.summary("team_performance_summary").collect()] == [team]

"""Season reports over hand-built payloads, with every expected row written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import audit, curated, summaries
from pitwall.streaming.flows import CHILDREN
from tests.builders import golden_payloads, payload, raw_df, result

D = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    return raw_df(spark, golden_payloads())


@pytest.fixture(scope="module")
def fact(raw):
    return curated.fact_results(CHILDREN["race_results_unnested"](raw)).cache()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_race_winners(fact):
    assert rows(summaries.race_winners(fact), "race_id", "driver_id", "team_id", "points") == [("r1", "ana", "red", 26.0)]


def test_season_standings(fact):
    got = rows(summaries.season_standings(fact), "season_year", "standing", "driver_id", "total_points", "wins")
    assert got == [(2023, 1, "ana", 12.0, 0), (2024, 1, "ana", 41.0, 1), (2024, 2, "ben", 19.0, 0), (2024, 3, "cy", 18.0, 0)]


def test_equal_points_and_wins_share_a_standing(spark):
    results = [result("a", "A", "t", "2", 10.0), result("b", "B", "t", "3", 10.0), result("c", "C", "t", "1", 10.0),
               result("d", "D", "t", "NC", None)]
    tied = curated.fact_results(CHILDREN["race_results_unnested"](
        raw_df(spark, [payload(1, 2024, "r1", "2024-03-02", "alpha", None, results)])))
    got = rows(summaries.season_standings(tied), "standing", "driver_id", "total_points")
    assert got == [(1, "c", 10.0), (2, "a", 10.0), (2, "b", 10.0), (4, "d", 0.0)]


def test_mid_season_team_moves(fact):
    got = [(r.season_year, r.driver_id, r.team_count, r.teams) for r in summaries.mid_season_team_moves(fact).collect()]
    assert got == [(2024, "cy", 2, ["blue", "red"])]


def test_driver_points_progression(fact):
    got = rows(summaries.driver_points_progression(fact).where("driver_id = 'ana'"),
               "season_year", "race_id", "points", "cumulative_points", "races_so_far")
    assert got == [(2023, "r0", 12.0, 12.0, 1), (2024, "r1", 26.0, 26.0, 1), (2024, "r2", 15.0, 41.0, 2)]


def test_constructor_standings(raw, fact):
    teams = curated.dim_teams(CHILDREN["race_teams"](raw))
    got = rows(summaries.constructor_standings(fact, teams), "season_year", "standing", "team_id", "total_points", "wins")
    assert got == [(2023, 1, "blue", 12.0, 0), (2024, 1, "red", 60.0, 1), (2024, 2, "blue", 18.0, 0)]


def test_classification_follows_the_latest_payload(raw):
    got = rows(curated.current_classification(raw), "race_id", "result_index", "driver_id", "position_int", "points")
    assert got == [("r0", 0, "ana", 4, 12.0), ("r1", 0, "ana", 1, 26.0), ("r1", 1, "ben", 10, 1.0),
                   ("r2", 0, "ana", 3, 15.0), ("r2", 1, "ben", 2, 18.0), ("r2", 2, "cy", 11, 0.0)]


def test_late_loaded_races(raw):
    got = rows(audit.late_loaded_races(raw), "race_id", "race_date", "newest_prior_race_date")
    assert got == [("r0", D(2023, 3, 5), D(2024, 3, 9)), ("r1", D(2024, 3, 2), D(2024, 3, 9))]

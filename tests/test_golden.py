"""The four-load golden case through every layer, checked by hand-derived values."""

from __future__ import annotations

import pytest

from pitwall.operators import curated, flatten, lookup, summaries
from tests.builders import GOLDEN_LOOKUP, golden_payloads, lookup_files_df, raw_df


@pytest.fixture(scope="module")
def layers(spark):
    raw = raw_df(spark, golden_payloads())
    rows = lookup.track_type_rows(lookup_files_df(spark, GOLDEN_LOOKUP))
    results = flatten.race_results(raw)
    drivers = curated.dim_drivers(flatten.race_drivers(raw))
    teams = curated.dim_teams(flatten.race_teams(raw))
    circuits = curated.dim_circuits(flatten.race_circuits(raw), lookup.latest_track_type(rows))
    fact = curated.fact_results(results)
    return dict(raw=raw, rows=rows, results=results, drivers=drivers, teams=teams, circuits=circuits, fact=fact)


def test_row_counts(layers):
    raw = layers["raw"]
    assert raw.count() == 4
    assert layers["rows"].count() == 3
    assert flatten.race_circuits(raw).count() == 4
    for f in (flatten.race_results, flatten.race_drivers, flatten.race_teams):
        assert f(raw).count() == 9
    assert layers["fact"].count() == 7
    assert layers["drivers"].count() == 3
    assert layers["teams"].count() == 2
    assert layers["circuits"].count() == 2


def test_late_old_race_does_not_overwrite_dimension(layers):
    ana = layers["drivers"].where("driver_id = 'ana'").first()
    assert ana["name"] == "Ana"


def test_reload_corrects_but_never_deletes(layers):
    fact = {(r.race_id, r.driver_id): r for r in layers["fact"].collect()}
    assert fact[("r1", "ana")].driver_race_points == 26.0
    assert ("r1", "cy") in fact and fact[("r1", "cy")].driver_race_points == 18.0


def test_driver_summary(layers):
    got = summaries.driver_summary(layers["fact"], layers["drivers"], layers["teams"]).collect()
    table = {(r.season_year, r.driver_id, r.team_id): (r.driver_name, r.races_entered, r.wins, r.podiums,
                                                        r.total_points, r.avg_finish_position,
                                                        r.best_finish_position) for r in got}
    assert table == {
        (2023, "ana", "blue"): ("Ana", 1, 0, 0, 12.0, 4.0, 4),
        (2024, "ana", "red"): ("Ana", 2, 1, 2, 41.0, 2.0, 1),
        (2024, "ben", "red"): ("Ben", 2, 0, 1, 19.0, 6.0, 2),
        (2024, "cy", "blue"): ("Cy", 1, 0, 1, 18.0, 2.0, 2),
        (2024, "cy", "red"): ("Cy", 1, 0, 0, 0.0, 11.0, 11),
    }


def test_driver_summary_compat_keeps_text_minimum(layers):
    got = summaries.driver_summary(layers["fact"], layers["drivers"], layers["teams"], compat=True)
    best = {(r.season_year, r.driver_id, r.team_id): r.best_finish_position for r in got.collect()}
    assert best[(2024, "ben", "red")] == "10"
    assert best[(2024, "ana", "red")] == "1"


def test_team_summary(layers):
    got = {r.team_id: (r.races_entered, r.wins, r.podiums, r.total_points, r.drivers_used)
           for r in summaries.team_summary(layers["fact"], layers["teams"]).collect()}
    assert got == {"blue": (2, 0, 1, 30.0, 2), "red": (2, 1, 3, 60.0, 3)}


def test_circuit_summary(layers):
    import datetime as dt

    got = {r.circuit_id: (r.track_type, r.total_races_held, r.first_race_date, r.last_race_date, r.lap_record_time)
           for r in summaries.circuit_summary(layers["fact"], layers["circuits"]).collect()}
    assert got == {
        "alpha": ("hybrid", 2, dt.date(2023, 3, 5), dt.date(2024, 3, 2), "1:31.4"),
        "beta": (None, 1, dt.date(2024, 3, 9), dt.date(2024, 3, 9), "1:28.0"),
    }

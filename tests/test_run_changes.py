"""Changes by a run, gaps to backfill, recovered results, teammates and track types, by rows written out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from pitwall.operators import audit, backfill, changes, curated, flatten, recovery, teammates
from pitwall.plans import jobs
from pitwall.schemas import LANDED_FILE, LOOKUP_FILE
from tests.builders import GOLDEN_LOOKUP, UTC, golden_payloads, lookup_files_df, payload, raw_df, result

T = dt.datetime(2024, 7, 1, tzinfo=UTC)


def landed(spark, *bodies):
    """Files a.json, b.json and so on, one hour apart; bodies are texts or payload fields."""
    rows = [(f"/landing/{chr(97 + i)}.json", T + dt.timedelta(hours=i), b if isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED_FILE)


def body(season=2024, race="r1", rnd="1", date="2024-03-02", **results):
    """A made-up payload; each result is driver=(position, points)."""
    return {"season": season, "races": {"raceId": race, "round": rnd, "date": date, "circuit": [{"circuitId": "alpha"}], "results": [
        {"driver": {"driverId": d}, "team": {"teamId": "red"}, "position": p, "points": x} for d, (p, x) in results.items()]}}


def test_missing_rounds(spark):
    def loaded(season, rnd, results=True):
        row = payload(1, season, "r", "2024-01-01", "alpha", None, [result("ana", "Ana", "red", "1", 1.0)] if results else [])
        row["races"]["round"] = rnd
        return row

    top = 2_147_483_647
    raw = raw_df(spark, [loaded(2020, "1"), loaded(2020, "2"), loaded(2021, "3"), loaded(2021, "3"), loaded(2021, "4", False),
                         loaded(2021, "6"), loaded(2021, "8", False), loaded(2022, str(top)), loaded(2023, "2", False),
                         loaded(None, "5"), loaded(2020, "R9"), loaded(2020, "0"), loaded(2020, "-4"), loaded(2020, str(top + 1))])
    gaps = backfill.missing_rounds(raw)
    assert {tuple(r) for r in gaps.collect()} == {(2021, 1, 2, 2), (2021, 4, 5, 2), (2021, 7, 8, 2), (2022, 1, top - 1, top - 1),
                                                  (2023, 1, 2, 2)}
    wanted = backfill.gap_requests(gaps, last_round=7).orderBy("season", "round").collect()
    assert [(r.season, r.round) for r in wanted if r.season != "2022"] == [
        ("2021", "1"), ("2021", "2"), ("2021", "4"), ("2021", "5"), ("2021", "7"), ("2023", "1"), ("2023", "2")]
    assert len(wanted) == 14 and len({r.request_id for r in wanted}) == 14


def test_recovered_results(spark):
    """Made-up damage: line breaks, other spellings of names, numbers as text, and bodies that stay unreadable."""
    fine = body(ana=("1", 25.0))
    pretty = json.dumps(body(ana=("1", 25.0), ben=("2", 18.0)), indent=1)
    renamed = json.dumps(body(cy=("3", 15.0))).replace('"raceId"', '"RaceID"').replace('"season": 2024', '"season": "2024"')
    both = json.dumps(body(dee=("4", 12.0))).replace('"points": 12.0', '"Points": 1.5, "points": 12.0, "POINTS": 3')
    half = json.dumps(body(eve=("5", "9.5"))).replace('"round": "1"', '"round": 1, "unknown": {"a": [1.50]}')
    got = recovery.misread_results(landed(spark, fine, pretty, renamed, both, half, "[1]", pretty[:-9], "{}", '{"season": NaN}'))
    rows = {(r.file_path[9:10], r.result_index): (r.problem, r.season_year, r.race_id, r.driver_id, r.driver_race_points)
            for r in got.collect()}
    assert rows == {("b", 0): ("not_loaded", 2024, "r1", "ana", 25.0), ("b", 1): ("not_loaded", 2024, "r1", "ben", 18.0),
                    ("c", 0): ("misread", 2024, "r1", "cy", 15.0), ("e", 0): ("misread", 2024, "r1", "eve", 9.5)}
    partial = landed(spark, pretty).withColumn("file_path", F.lit("/landing/a.json.tmp"))
    assert recovery.misread_results(partial).count() == 0


def test_teammates(spark):
    def entry(driver, team, position, grid, points):
        return result(driver, driver, team, position, points) | {"grid": grid}

    raw = raw_df(spark, [
        payload(1, 2024, "r1", "2024-03-02", "alpha", None, [
            entry("b", "red", "10", "2", 1.0), entry("a", "red", "9", "10", 2.0), entry("c", "red", "NC", "3", None),
            entry("d", "blue", "1", "1", 25.0), entry(None, "red", "3", "4", 15.0)]),
        payload(2, 2024, "r2", "2024-03-09", "beta", None, [
            entry("a", "red", "4", "PL", 12.0), entry("b", "red", "3", "1", 15.0), entry("c", "blue", "5", "5", 10.0),
            entry("d", "blue", "5", "", 10.0)])])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in teammates.teammate_head_to_head(
        curated.fact_results(flatten.race_results(raw))).collect()}
    assert got == {(2024, "red", "a", "b"): (2, 1, 1, 0, 1, 14.0, 16.0), (2024, "red", "a", "c"): (1, 0, 0, 0, 1, 2.0, 0.0),
                   (2024, "red", "b", "c"): (1, 0, 0, 1, 0, 1.0, 0.0), (2024, "blue", "c", "d"): (1, 0, 0, 0, 0, 10.0, 10.0)}


def test_drivers_by_track_type(spark):
    root = tempfile.mkdtemp(prefix="pitwall-tracks-")
    raw_df(spark, golden_payloads()).write.parquet(os.path.join(root, "race_payloads.parquet"))
    spelled = [*GOLDEN_LOOKUP, ("/lookup/b.csv", 3, "circuit_Id,track_type\nalpha, Hybrid \nbeta,\n")]
    lookup_files_df(spark, spelled).write.parquet(os.path.join(root, "track_type_files.parquet"))
    assert spark.read.parquet(os.path.join(root, "track_type_files.parquet")).schema == LOOKUP_FILE
    got = {tuple(r) for r in jobs.driver_track_type_summary(spark, root).collect()}
    assert got == {("ana", "hybrid", "Ana", 2, 1, 1, 38.0, 2.5), ("ana", None, "Ana", 1, 0, 1, 15.0, 3.0),
                   ("ben", "hybrid", "Ben", 1, 0, 0, 1.0, 10.0), ("ben", None, "Ben", 1, 0, 1, 18.0, 2.0),
                   ("cy", "hybrid", "Cy", 1, 0, 1, 18.0, 2.0), ("cy", None, "Cy", 1, 0, 0, 0.0, 11.0)}


def test_numbers_beyond_int_are_cast_failures(spark):
    big = 3_000_000_000
    row = payload(1, big, "r1", "2024-03-02", "alpha", None, [result("ana", "Ana", "red", "1", 1.0, number=big)])
    row["races"]["circuit"][0].update(corners=big, firstParticipationYear=-big, fastestLapYear=big)
    row["races"]["results"][0]["team"].update(constructorsChampionships=big, driversChampionships=5, firstAppareance=big)
    got = {(r.result_index, r.field, r.value, r.occurrences) for r in flatten.cast_failures(raw_df(spark, [row, row])).collect()}
    text = str(big)
    assert got == {(None, "season", text, 2), (None, "corners", text, 2), (None, "firstParticipationYear", "-" + text, 2),
                   (None, "fastestLapYear", text, 2), (0, "number", text, 2), (0, "constructorsChampionships", text, 2),
                   (0, "firstAppareance", text, 2)}


def test_any_row_that_disagrees_with_its_path_is_a_mismatch(spark):
    good = payload(1, 2024, "r1", "2024-03-02", "alpha", None, [], path="/landing/2024_1_99.json")
    other, odd = good | {"season_requested": "2020"}, good | {"file_path": "/landing/notes.json"}
    for rows in ([good, other], [other, good]):
        got = audit.lineage_from_path(raw_df(spark, [*rows, odd]), "http://api/").collect()
        assert {(r.path_season, r.path_source_url, r.mismatch) for r in got} == {
            ("2024", "http://api/2024/1/race", True), (None, None, None)}

"""Small hand-built race payloads for tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt

from pitwall import schemas

UTC = dt.timezone.utc


def result(driver, name, team, position, points, birthday=None, number=None, surname=None):
    return {
        "driver": {"birthday": birthday, "driverId": driver, "name": name, "nationality": None, "number": number,
                   "shortName": None, "surname": surname, "url": None},
        "fastLap": None, "grid": None, "points": points, "position": position, "retired": None,
        "team": {"constructorsChampionships": None, "driversChampionships": None, "firstAppareance": None,
                 "nationality": None, "teamId": team, "teamName": team, "url": None},
        "time": None,
    }


def payload(load: int, season, race, date, circuit, lap_record, results, circuits=None,
            path=None, load_time=None):
    circuit_list = circuits if circuits is not None else (
        [{"circuitId": circuit, "circuitLength": None, "circuitName": circuit, "city": None, "corners": None,
          "country": None, "fastestLapDriverId": None, "fastestLapTeamId": None, "fastestLapYear": None,
          "firstParticipationYear": None, "lapRecord": lap_record, "url": None}] if circuit else [])
    t = load_time or dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(hours=load)
    return {
        "file_path": path or f"/landing/{season}_{race}_{load}.json",
        "api": None, "limit": None, "offset": None,
        "races": {"circuit": circuit_list, "date": date, "raceId": race, "raceName": race, "results": results,
                  "round": "1", "time": None, "url": None},
        "season": season, "total": None, "url": None,
        "source_url": "https://api.example.test/x", "season_requested": str(season), "round_requested": "1",
        "load_date_time": t, "file_modification_time": t,
    }


def golden_payloads():
    """Four loads: load 3 corrects load 1 and omits cy; load 4 is an older race arriving late."""
    return [
        payload(1, 2024, "r1", "2024-03-02", "alpha", "1:31.4", [
            result("ana", "Ana", "red", "1", 25.0), result("ben", "Ben", "red", "10", 1.0),
            result("cy", "Cy", "blue", "2", 18.0)]),
        payload(2, 2024, "r2", "2024-03-09", "beta", "1:28.0", [
            result("ana", "Ana", "red", "3", 15.0), result("ben", "Ben", "red", "2", 18.0),
            result("cy", "Cy", "red", "11", 0.0)]),
        payload(3, 2024, "r1", "2024-03-02", "alpha", "1:31.4", [
            result("ana", "Ana", "red", "1", 26.0), result("ben", "Ben", "red", "10", 1.0)]),
        payload(4, 2023, "r0", "2023-03-05", "alpha", "1:33.0", [
            result("ana", "Anna", "blue", "4", 12.0)]),
    ]


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_RACE)


def lookup_files_df(spark, files):
    """files: list of (path, modification hour, content)."""
    rows = [(p, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=h), c) for p, h, c in files]
    return spark.createDataFrame(rows, schemas.LOOKUP_FILE)


GOLDEN_LOOKUP = [
    ("/lookup/a_initial_load.csv", 1, "circuit_Id,track_type\nalpha,permanent\ngamma,street\n"),
    ("/lookup/a_incremental_load_001.csv", 2, "circuit_Id,track_type\nalpha,hybrid\n"),
]

"""Requested races from the request to their results, with an API made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import urllib.error

from pitwall.plans import requests
from tests.builders import UTC

REPLIES = {  # by season and round
    "2024/1": [("r1", "ana", "1", 25.0), ("r1", "ben", "2", 18.0), ("r1", "ana", "3", 15.0)],
    "2024/2": [("r1", "ana", "9", 2.0), (None, "cy", "1", 25.0)], " 5/a+b": [("r5", "dee", "4", None)],
}


def answer(url: str, timeout: float) -> tuple[int, str]:
    season, rnd = url.removeprefix("http://api/").removesuffix("/race").split("/")
    if season == "1999":
        raise urllib.error.HTTPError(url, 404, "not found", None, None)
    if season == "2000":
        return 200, '{"season": 2000,\n "races": null}'
    if season == "2001":
        return 200, "[1, 2]"
    rows = REPLIES[f"{season}/{rnd}"]
    return 200, json.dumps({"season": 2024, "races": {"raceId": rows[0][0], "round": "1", "results": [
        {"driver": {"driverId": d}, "position": p, "points": x} for r, d, p, x in rows if r]}}) + "\n"


def test_results_of_requests(spark):
    asked = [(1, "2024", "1", 1), (2, "2024", "2", 3), (3, "2024", "1", 2), (4, " 5", "a+b", 1), (5, "1999", "1", 9),
             (6, "2000", "1", 9), (7, "2001", "1", 9), (8, None, "1", 9), (9, "2024", "", 9), (10, "2024", "1", 2)]
    rows = spark.createDataFrame([(i, s, r, dt.datetime(2024, 1, day, tzinfo=UTC)) for i, s, r, day in asked],
                                 "request_id long, season string, round string, requested_at timestamp")
    folder = tempfile.mkdtemp(prefix="pitwall-requests-")
    requests.run_requests(rows, "http://api", folder, transport=answer)

    outcomes = {r.request_id: (r.landed_path is not None, r.reason) for r in requests.request_outcomes(rows, folder).collect()}
    assert outcomes == {**dict.fromkeys((1, 2, 3, 4, 10), (True, None)), 5: (False, "HTTP 404"),
                        6: (False, "body has several lines"), 7: (False, "body is not a JSON object"),
                        **dict.fromkeys((8, 9), (False, "season or round is missing"))}
    assert len([n for n in os.listdir(f"{folder}/landing") if n.endswith(".json")]) == 5
    found = {(r.race_id, r.driver_id): (r.season_requested, r.round_requested, r.driver_race_final_position, r.driver_race_points)
             for r in requests.requested_results(rows, folder).collect()}
    assert found == {("r1", "ana"): ("2024", "2", "9", 2.0), ("r1", "ben"): ("2024", "1", "2", 18.0),
                     ("r5", "dee"): (" 5", "a+b", "4", None)}


def test_no_requests(spark):
    rows = spark.createDataFrame([], "request_id long, season string, round string, requested_at timestamp")
    folder = tempfile.mkdtemp(prefix="pitwall-requests-")
    requests.run_requests(rows, "http://api", folder, transport=answer)
    assert requests.requested_results(rows, folder).count() == 0

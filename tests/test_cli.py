"""The command line runs a named job, and takes a race from the API to SQL over the stored datasets."""

from __future__ import annotations

import json
import os
import tempfile

from pitwall.__main__ import main
from pitwall.sources import fetch
from tests.conftest import data_dir


def test_job_command_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="pitwall-cli-"), "leaderboard")
    main(["job", "leaderboard_top_wins", "--root", os.path.join(data_dir(), "sf0.001"), "--out", out])
    got = spark.read.parquet(out)
    assert got.count() == 10 and got.columns[0] == "rank"


def made_up_api(url: str, timeout: float) -> tuple[int, str]:
    """A race with two invented drivers, in the shape of the results feed."""
    assert url == "http://api/2024/3/race"
    results = [{"driver": {"driverId": d, "name": d.title(), "surname": "Test"}, "team": {"teamId": "t", "teamName": "T"},
                "position": p, "points": n} for d, p, n in (("ann", "1", 25.0), ("bob", "2", 18.0))]
    return 200, json.dumps({"season": 2024, "races": {
        "raceId": "r3", "raceName": "Third", "round": "3", "date": "2024-04-01",
        "circuit": [{"circuitId": "c", "circuitName": "C"}], "results": results}})


def test_fetch_run_and_query(spark, monkeypatch):
    monkeypatch.setattr(fetch, "http_get", made_up_api)
    root = tempfile.mkdtemp(prefix="pitwall-cli-")
    os.mkdir(f"{root}/lookup")
    with open(f"{root}/lookup/a.csv", "w") as f:
        f.write("circuit_Id,track_type\nc,street\n")
    main(["fetch", "--season", "2024", "--round", "3", "--landing", f"{root}/landing", "--base-url", "http://api"])
    assert len(os.listdir(f"{root}/landing")) == 1
    main(["run", "--warehouse", f"{root}/wh", "--landing", f"{root}/landing", "--lookup", f"{root}/lookup",
          "--base-url", "http://api"])
    main(["sql", "select driver_id, wins from driver_performance_summary",
          "--warehouse", f"{root}/wh", "--out", f"{root}/out"])
    assert {tuple(r) for r in spark.read.parquet(f"{root}/out").collect()} == {("ann", 1), ("bob", 0)}


def test_race_and_backfill_from_request_to_results(spark, tmp_path, capsys):
    """The API is a folder of made-up replies, read through file URLs."""
    def reply(rnd: int, driver: str) -> None:
        folder = tmp_path / "api" / "2024" / str(rnd)
        folder.mkdir(parents=True)
        (folder / "race").write_text(json.dumps({"season": 2024, "races": {
            "raceId": f"r{rnd}", "round": str(rnd), "date": f"2024-03-0{rnd}", "raceName": f"Race {rnd}",
            "results": [{"driver": {"driverId": driver}, "team": {"teamId": "red"}, "position": "1", "points": 25}]}}))

    for rnd, driver in ((1, "ben"), (2, "cy"), (3, "ana")):
        reply(rnd, driver)
    common = ["--warehouse", f"{tmp_path}/wh", "--landing", f"{tmp_path}/landing", "--lookup", f"{tmp_path}/lookup",
              "--base-url", f"file://{tmp_path}/api"]
    main(["race", *common, "--season", "2024", "--round", "3"])
    shown = capsys.readouterr().out
    assert "Race 3" in shown and "ana" in shown and "ben" not in shown
    main(["backfill", *common])
    main(["sql", "SELECT driver_id FROM fact_race_results ORDER BY race_round", "--warehouse", f"{tmp_path}/wh"])
    shown = capsys.readouterr().out.split("driver_id")[-1]
    assert [shown.index(d) for d in ("ben", "cy", "ana")] == sorted(shown.index(d) for d in ("ben", "cy", "ana"))
    assert len(list((tmp_path / "landing").glob("*.json"))) == 3

"""Request validation, fetching through an injected transport, landing and backfill ranges.

No network is used: the transport is a function made up for the test."""

from __future__ import annotations

import os
import tempfile
import urllib.error

from pitwall.sources import fetch


def _requests(spark):
    rows = [(1, "2024", "1"), (2, None, "1"), (3, "2024", ""), (4, " 5", "3"), (5, "2023", "7"), (6, "2024", "1")]
    return spark.createDataFrame(rows, "request_id long, season string, round string")


def fake_transport(url: str, timeout: float):
    # Made-up API behaviour: one race missing, one error page, others JSON.
    assert timeout == 30
    if "/2023/7/" in url:
        raise urllib.error.HTTPError(url, 404, "missing", None, None)
    if "/ 5/" in url:
        return 200, "<html>rate limited</html>"
    return 200, '{"season": 2024, "races": {"raceId": "r1"}}\n'


def test_validate(spark):
    got = {r.request_id: (r.valid, r.url) for r in fetch.validate_fetch_requests(_requests(spark), "http://api").collect()}
    assert got[1] == (True, "http://api/2024/1/race")
    assert got[2] == (False, None) and got[3] == (False, None)
    assert got[4] == (True, "http://api/ 5/3/race")


def test_fetch_and_land(spark):
    fetched = fetch.fetch_payloads(_requests(spark), "http://api", transport=fake_transport, concurrency=3)
    got = {r.request_id: (r.status, r.error is None) for r in fetched.collect()}
    assert set(got) == {1, 4, 5, 6}
    assert got[5] == (404, False) and got[1] == (200, True)
    folder = os.path.join(tempfile.mkdtemp(prefix="pitwall-land-"), "landing")
    landed = {r.request_id: r for r in fetch.land_payloads(fetched, folder).collect()}
    assert landed[4].landed_path is None and landed[5].landed_path is None
    names = sorted(os.listdir(folder))
    assert len(names) == 2 and len(set(names)) == 2
    for n in names:
        season, rnd, ms = n[:-5].split("_")
        assert (season, rnd) == ("2024", "1") and ms.isdigit() and n.endswith(".json")
        with open(os.path.join(folder, n)) as f:
            assert "\n" not in f.read()


def test_backfill_range(spark):
    got = fetch.backfill_requests(_requests(spark)).collect()
    assert len(got) == 2 * 7
    assert {(r.season, r.round) for r in got} >= {("2023", "1"), ("2024", "7")}

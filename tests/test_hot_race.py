"""A race polled many times across several hours (a hot key), checked against brute force.

All drivers, values and load times are made up by a seeded generator."""

from __future__ import annotations

import datetime as dt
import random

from pitwall.operators import audit, curated, flatten
from tests.builders import UTC, payload, raw_df, result


def _history(seed: int = 7, loads: int = 60):
    rng = random.Random(seed)
    base = dt.datetime(2024, 6, 1, tzinfo=UTC)
    rows, truth = [], []
    for i in range(loads):
        t = base + dt.timedelta(minutes=7 * i)
        res = []
        for d in ("ana", "ben", "cy"):
            pos = rng.choice(["1", "2", "3", "NC"])
            pts = rng.choice([25.0, 18.0, None])
            number = rng.choice([7, 8])
            res.append(result(d, d.title(), "red", pos, pts, number=number))
            truth.append((d, i, t, pos, pts, number))
        rows.append(payload(i, 2024, "hot", "2024-03-02", "alpha", "1:00", res, load_time=t,
                            path=f"/l/2024_1_{i:04d}.json"))
    return rows, truth


def test_reload_corrections_match_brute_force(spark):
    rows, truth = _history()
    got = {r.driver_id: (r.loads, r.changes, r.first_position, r.last_position)
           for r in audit.reload_corrections(flatten.race_results(raw_df(spark, rows))).collect()}
    want = {}
    for d in ("ana", "ben", "cy"):
        seq = [(pos, pts) for dd, _, _, pos, pts, _ in sorted(truth, key=lambda x: x[2]) if dd == d]
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a != b)
        want[d] = (len(seq), changes, seq[0][0], seq[-1][0])
    assert got == want


def test_attribute_history_matches_brute_force(spark):
    rows, truth = _history(seed=11)
    got = {}
    for r in curated.driver_attribute_history(flatten.race_drivers(raw_df(spark, rows))).collect():
        got.setdefault(r.driver_id, []).append((r.version, r.number, r.is_current))
    for d in ("ana", "ben", "cy"):
        seq = [n for dd, _, _, _, _, n in sorted(truth, key=lambda x: x[2]) if dd == d]
        runs = [seq[0]] + [b for a, b in zip(seq, seq[1:]) if a != b]
        want = [(i + 1, n, i == len(runs) - 1) for i, n in enumerate(runs)]
        assert sorted(got[d]) == want, d

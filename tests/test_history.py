"""Driver attribute history (SCD type 2) across races, reloads and chunk boundaries."""

from __future__ import annotations

import datetime as dt

from pitwall.operators import curated, flatten
from tests.builders import UTC, payload, raw_df, result


def _load(n, race, date, number, hour_offset=0):
    t = dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(minutes=25 * n + 60 * hour_offset)
    return payload(n, 2024, race, date, "alpha", "1:00", [result("ana", "Ana", "red", "1", 1.0, number=number)],
                   load_time=t)


def test_versions_follow_race_dates_and_returning_values(spark):
    rows = [
        _load(1, "r1", "2024-03-02", 7),
        _load(2, "r1", "2024-03-02", 7),      # same chunk, unchanged
        _load(3, "r1", "2024-03-02", 8),      # same race, later load hour: a change
        _load(4, "r2", "2024-03-09", 8),
        _load(5, "r3", "2024-03-16", 7),      # the old value returns: a new version
        _load(6, "r0", "2024-02-20", 5),      # an older race loaded late sorts first
    ]
    got = curated.driver_attribute_history(flatten.race_drivers(raw_df(spark, rows))).orderBy("version").collect()
    assert [(r.version, r.number, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        (1, 5, dt.date(2024, 2, 20), dt.date(2024, 3, 2), False),
        (2, 7, dt.date(2024, 3, 2), dt.date(2024, 3, 2), False),
        (3, 8, dt.date(2024, 3, 2), dt.date(2024, 3, 16), False),
        (4, 7, dt.date(2024, 3, 16), None, True),
    ]


def test_unchanged_across_chunks_is_one_version(spark):
    rows = [_load(i, f"r{i}", f"2024-03-{i + 1:02d}", 9, hour_offset=i) for i in range(1, 6)]
    got = curated.driver_attribute_history(flatten.race_drivers(raw_df(spark, rows))).collect()
    assert [(r.version, r.number, r.valid_from, r.is_current) for r in got] == [(1, 9, dt.date(2024, 3, 2), True)]


def test_reload_corrections_across_hour_chunks(spark):
    from pitwall.operators import audit

    base = dt.datetime(2024, 6, 1, tzinfo=UTC)
    loads = [(0, "1", 25.0), (30, "1", 25.0), (70, "2", 18.0), (140, "2", 18.0), (160, "2", 19.0)]
    rows = [payload(i, 2024, "r1", "2024-03-02", "alpha", "1:00",
                    [result("ana", "Ana", "red", pos, pts), result("ben", "Ben", "red", "3", 15.0)],
                    load_time=base + dt.timedelta(minutes=m)) for i, (m, pos, pts) in enumerate(loads)]
    got = {r.driver_id: (r.loads, r.changes, r.first_position, r.last_position)
           for r in audit.reload_corrections(flatten.race_results(raw_df(spark, rows))).collect()}
    assert got == {"ana": (5, 2, "1", "2"), "ben": (5, 0, "3", "3")}

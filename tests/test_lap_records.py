"""Lap records and the compaction of the history, by rows written out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pitwall.operators import compaction, curated, flatten, lap_records
from tests.builders import golden_payloads, payload, raw_df, result


def test_lap_record_progression(spark):
    def race(load, race_id, date, circuit, **laps):
        entries = [result(d, d, "red", "1", 1.0) | {"fastLap": lap} for d, lap in laps.items()]
        return payload(load, 2024, race_id, date, circuit, None, entries)

    raw = raw_df(spark, [
        race(1, "r1", "2020-05-01", "alpha", ana="1:31.500", ben="1:31.499", cy="0:00.1"),
        race(2, "r2", "2021-05-01", "alpha", ana="1:31.499", ben="1:61.000"),
        race(3, "r4", "2022-05-01", "alpha", ana="1:30.000"), race(4, "r3", "2022-05-01", "alpha", dee="1:30.000", ben="1:30.000"),
        race(5, "r5", "2023-05-01", "alpha", ana="59.999", ben=None), race(6, "r6", "2024-05-01", "alpha", ana="0:59.999"),
        race(7, "r7", "2020-01-01", "beta", ana="12:00.000"), race(8, "r8", "bad", "beta", ana="1:00.000"),
        race(9, "r9", "2020-01-01", None, ana="1:00.000")])
    got = lap_records.lap_record_progression(curated.fact_results(flatten.race_results(raw))).collect()
    day = {y: dt.date(y, 5, 1) for y in range(2020, 2025)}
    assert {tuple(r) for r in got} == {
        ("alpha", day[2020], 91499, "r1", "ben", "red", None, day[2022]),
        ("alpha", day[2022], 90000, "r3", "ben", "red", 1499, day[2024]),
        ("alpha", day[2024], 59999, "r6", "ana", "red", 30001, None),
        ("beta", dt.date(2020, 1, 1), 720000, "r7", "ana", "red", None, None)}


def datasets(raw) -> list:
    found = [curated.fact_results(flatten.race_results(raw)), curated.dim_drivers(flatten.race_drivers(raw)),
             curated.dim_teams(flatten.race_teams(raw)),
             curated.newest(flatten.race_circuits(raw), ["circuit_id"], curated.DIM_ORDER[:-1])]
    return [sorted(map(tuple, df.collect()), key=repr) for df in found]


def test_history_without_replaced_loads_gives_the_same_datasets(spark):
    payloads = golden_payloads()
    replaced = payload(0, 2024, "r1", "2024-03-02", "alpha", "1:40", [result("ana", "Ana", "red", "5", 10.0)])
    raw = raw_df(spark, [replaced, *payloads, payloads[2]])
    usage = compaction.load_usage(raw)
    got = {r.file_path.rsplit("_", 1)[1]: tuple(r)[2:] for r in usage.collect()}
    assert got == {"0.json": (1, 0, 0, 0, 0, False), "1.json": (1, 1, 0, 1, 0, True), "2.json": (1, 3, 3, 1, 1, True),
                   "3.json": (2, 2, 0, 0, 1, True), "4.json": (1, 1, 0, 0, 0, True)}
    for i, rows in enumerate(datasets(raw), start=1):
        assert sum(v[i] for v in got.values()) == len(rows)
    folder = tempfile.mkdtemp(prefix="pitwall-history-")
    compacted, archive = os.path.join(folder, "compacted"), os.path.join(folder, "archive")
    compaction.split_history(raw, usage, compacted, archive)
    kept = spark.read.parquet(compacted)
    assert (kept.count(), spark.read.parquet(archive).count()) == (4, 1)
    later = raw_df(spark, [payload(20, 2024, "r2", "2024-03-09", "beta", "1:27", [result("cy", "Cy", "blue", "1", 25.0)])])
    assert datasets(kept) == datasets(raw) and datasets(kept.unionByName(later)) == datasets(raw.unionByName(later))

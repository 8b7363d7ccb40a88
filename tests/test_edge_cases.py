"""Dirty-input behaviour of the flattening, parsing and summary operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions import birthday_format, int_or_null, parse_birthday, strict_date, utc_day
from pitwall.operators import audit, curated, flatten, summaries
from tests.builders import payload, raw_df, result


def test_birthday_formats(spark):
    texts = ["1990-02-03", "03/02/1990", "3/2/1990", "1990-2-3", "31/02/1990", "03/02/90", "", "unknown", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.d, r.f) for r in df.select("t", parse_birthday("t").alias("d"), birthday_format("t").alias("f"))
           .collect()}
    feb3 = dt.date(1990, 2, 3)
    assert got["1990-02-03"] == (feb3, "iso")
    assert got["03/02/1990"] == (feb3, "day_first")
    for bad in ["3/2/1990", "1990-2-3", "31/02/1990", "03/02/90", "", "unknown", None]:
        assert got[bad] == (None, None), bad


def test_integer_and_date_text(spark):
    df = spark.createDataFrame([("5",), (" 5",), ("NC",), ("",), ("1.5",), ("99999999999",), ("-3",)], "t string")
    got = {r.t: r.i for r in df.select("t", int_or_null("t").alias("i")).collect()}
    assert got == {"5": 5, " 5": None, "NC": None, "": None, "1.5": None, "99999999999": None, "-3": -3}
    d = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-2-9",)], "t string")
    assert [r.x for r in d.select(strict_date("t").alias("x")).collect()] == [dt.date(2024, 2, 29), None, None]


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_day("ts").alias("d")).first().d == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def _raw(spark):
    return raw_df(spark, [
        payload(1, 2024, "r1", "2024-03-02", "alpha", "1:30", [
            result("ana", "Ana", "red", "NC", 12.5), result(None, "Nobody", "red", "1", 25.0),
            result("ben", "Ben", "blue", "", None)]),
        payload(2, 2024, "r2", "2024-03-09", None, None, [result("ana", "Ana", "red", "2", 18.0)], circuits=[]),
        payload(3, 2024, "r3", "2024-03-16", "beta", "1:20", None),
        payload(4, 2024, "r4", "bad-date", "gamma", "1:10", []),
    ])


def test_unnest_skips_null_and_empty_results(spark):
    raw = _raw(spark)
    assert flatten.race_results(raw).count() == 4
    assert flatten.race_circuits(raw).count() == 4
    header = {r.race_id: r.result_count for r in flatten.race_header(raw).collect()}
    assert header == {"r1": 3, "r2": 1, "r3": None, "r4": 0}


def test_empty_circuit_array_gives_null_id_and_half_points_survive(spark):
    res = {(r.race_id, r.driver_id): r for r in flatten.race_results(_raw(spark)).collect()}
    assert res[("r2", "ana")].circuit_id is None
    assert res[("r1", "ana")].driver_race_points == 12.5
    assert res[("r1", "ana")].driver_race_final_position == "NC"


def test_status_codes_count_as_races_but_not_positions(spark):
    raw = _raw(spark)
    fact = curated.fact_results(flatten.race_results(raw))
    drivers = curated.dim_drivers(flatten.race_drivers(raw))
    teams = curated.dim_teams(flatten.race_teams(raw))
    got = {r.driver_id: r for r in summaries.driver_summary(fact, drivers, teams).collect()}
    assert got["ana"].races_entered == 2 and got["ana"].best_finish_position == 2
    assert got["ana"].avg_finish_position == 2.0 and got["ana"].total_points == 30.5
    assert got["ben"].best_finish_position is None and got["ben"].total_points is None
    assert None not in got


def test_null_driver_counts_for_team(spark):
    raw = _raw(spark)
    fact = curated.fact_results(flatten.race_results(raw))
    teams = curated.dim_teams(flatten.race_teams(raw))
    red = summaries.team_summary(fact, teams).where("team_id = 'red'").first()
    assert red.wins == 1 and red.drivers_used == 1 and red.total_points == 55.5
    recon = {r.team_id: r for r in summaries.points_reconciliation(
        summaries.team_summary(fact, teams),
        summaries.driver_summary(fact, curated.dim_drivers(flatten.race_drivers(raw)), teams)).collect()}
    assert recon["red"].matches is False and recon["red"].difference == 25.0
    assert recon["blue"].matches is True


def test_quarantine_reasons(spark):
    rows = [payload(1, 2024, "r1", "2024-03-02", "alpha", "1:30", [result("a", "A", "t", "1", 1.0)])]
    unreadable = payload(2, 2024, "x", "2024-03-02", "alpha", "1", [])
    unreadable.update({k: None for k in ["api", "limit", "offset", "races", "season", "total", "url"]})
    rows += [unreadable,
             payload(3, 2024, "", "2024-03-02", "alpha", "1", []),
             payload(4, 2024, "r4", "2024-13-01", "alpha", "1", []),
             payload(5, 2024, "r5", "2024-03-02", None, None, [], circuits=[]),
             payload(6, 2024, "r6", "2024-03-02", "alpha", "1", [])]
    got = [r.reason for r in audit.quarantine_summary(audit.classify_payloads(raw_df(spark, rows)))
           .orderBy("file_path").collect()]
    assert sorted(got, key=str) == sorted([None, "unreadable", "no_race_id", "bad_date", "no_circuit", "no_results"],
                                          key=str)


def test_body_checks(spark):
    # Made-up landed bodies: valid, pretty-printed, array, junk, null and a non-json name.
    rows = [("/l/a.json", '{"a": 1}'), ("/l/b.json", '{\n "a": 1\n}'), ("/l/c.json", "[]"),
            ("/l/d.json", "rate limit exceeded"), ("/l/e.json", "null"), ("/l/f.json.tmp", '{"a": 1}'),
            ("/l/g.json", '{"a": 1'), ("/l/h.json", ' {"a": 1} \n\n')]
    df = spark.createDataFrame(rows, "file_path string, body string")
    got = {r.file_path: (r.parses, r.is_object, r.line_count, r.accepted, r.reason)
           for r in audit.body_checks(df).collect()}
    assert got["/l/a.json"] == (True, True, 1, True, None)
    assert got["/l/b.json"] == (True, True, 3, False, "multi_line")
    assert got["/l/c.json"] == (True, False, 1, False, "not_object")
    assert got["/l/d.json"] == (False, False, 1, False, "not_json")
    assert got["/l/e.json"] == (True, False, 1, False, "not_object")
    assert got["/l/f.json.tmp"][4] == "not_json_file"
    assert got["/l/g.json"][4] == "not_json"
    assert got["/l/h.json"] == (True, True, 1, True, None)


def test_duplicate_landings_exact_text(spark):
    rows = [("/l/a.json", "x"), ("/l/b.json", "x"), ("/l/c.json", "x "), ("/l/d.json", ""), ("/l/e.json", "")]
    got = {r.file_path: (r.duplicate_of, r.copies) for r in audit.duplicate_landings(
        spark.createDataFrame(rows, "file_path string, body string")).collect()}
    assert got == {"/l/a.json": ("/l/a.json", 2), "/l/b.json": ("/l/a.json", 2),
                   "/l/d.json": ("/l/d.json", 2), "/l/e.json": ("/l/d.json", 2)}


def test_latest_by_key_is_order_independent(spark):
    from pitwall.operators.latest import latest_by_key

    rows = [(k, i % 7, i) for k in ("a", "b", None) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    one = latest_by_key(df, ["k"], ["o"], ["v"]).collect()
    two = latest_by_key(df.orderBy(F.rand(seed=3)).repartition(5), ["k"], ["o"], ["v"]).collect()
    assert sorted(one, key=str) == sorted(two, key=str)
    assert {r.k: (r.o, r.v) for r in one} == {"a": (6, 48), "b": (6, 48), None: (6, 48)}


def test_huge_integer_position_is_numeric_text_but_no_position(spark):
    raw = raw_df(spark, [payload(1, 2024, "r1", "2024-03-02", "alpha", "1:30", [
        result("ana", "Ana", "red", "99999999999", 1.0), result("ben", "Ben", "red", "DNF", 0.0)])])
    fact = curated.fact_results(flatten.race_results(raw))
    assert [r.position_text for r in summaries.non_numeric_positions(fact).collect()] == ["DNF"]
    assert {r.driver_race_final_position: r.pos for r in summaries.with_pos(fact).collect()} == {
        "99999999999": None, "DNF": None}
    failures = {(r.field, r.value) for r in flatten.cast_failures(raw).collect()}
    assert failures == {("position", "DNF")}


def test_json_value_is_whole_text_and_strict(spark):
    import json

    from pitwall.functions import is_json_object, is_json_value

    # Made-up bodies: trailing text, concatenated documents, non-standard literals and layouts.
    texts = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}, {"b":2}', "null", " null ", "", " ", "[]", '{"a":1}',
             '{\n "a": 1\n}\n', "{'a':1}", "NaN", '"a\tb"', '{"a":1,}', "[1,]", "01", "﻿{\"a\":1}",
             '{"a":1} // c', '{"a":"\\u00e9"}', "true", '{"a":1}\n\n', '{"a":1,"a":2}', "1] [2", "Infinity",
             "1e400", '"\\ud800"', "[1,,2]"]

    def strict(t):
        def reject(x):
            raise ValueError(x)
        try:
            return True, isinstance(json.loads(t, parse_constant=reject), dict)
        except ValueError:
            return False, False

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.v, r.o) for r in df.select("t", is_json_value("t").alias("v"), is_json_object("t").alias("o"))
           .collect()}
    assert got == {t: strict(t) for t in texts}


def test_circuits_without_results_are_not_summarised(spark):
    raw = _raw(spark)
    circuits = curated.dim_circuits(flatten.race_circuits(raw), spark.createDataFrame([], "circuit_id string, track_type string"))
    fact = curated.fact_results(flatten.race_results(raw))
    assert sorted(r.circuit_id for r in circuits.collect() if r.circuit_id) == ["alpha", "beta", "gamma"]
    assert [r.circuit_id for r in summaries.circuit_summary(fact, circuits).collect()] == ["alpha"]


def test_correction_in_the_same_batch_wins_by_file_time(spark):
    same = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    first = payload(1, 2024, "r1", "2024-03-02", "alpha", "1:00", [result("ana", "Ana", "red", "2", 18.0)],
                    path="/l/2024_1_2000.json", load_time=same)
    fix = payload(2, 2024, "r1", "2024-03-02", "alpha", "1:00", [result("ana", "Ana", "red", "1", 25.0)],
                  path="/l/2024_1_1000.json", load_time=same)
    fix["file_modification_time"] = same + dt.timedelta(minutes=5)
    fact = curated.fact_results(flatten.race_results(raw_df(spark, [first, fix]))).collect()
    assert [(r.driver_race_final_position, r.driver_race_points) for r in fact] == [("1", 25.0)]
    ties = audit.batch_load_ties(raw_df(spark, [first, fix])).collect()
    assert [(r.race_id, r.tied_files, r.winner_file_path) for r in ties] == [("r1", 2, "/l/2024_1_1000.json")]

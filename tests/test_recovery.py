"""Old files, interrupted merges and fetched requests: nothing is skipped, lost or sent twice."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest

from pitwall.functions.parsing import is_int_text
from pitwall.sources import fetch
from pitwall.sources.tables import file_stream
from pitwall.streaming.merge import merge_batch, read_merged
from pitwall.streaming.sinks import append_stream


def test_old_files_are_streamed(spark):
    work = tempfile.mkdtemp(prefix="pitwall-old-")
    source = os.path.join(work, "in")

    def arrive(value, age_days):
        staged = os.path.join(work, f"staged-{value}")
        spark.range(value, value + 1).coalesce(1).write.parquet(staged)
        name = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
        target = os.path.join(source, f"{value}.parquet")
        os.makedirs(source, exist_ok=True)
        shutil.copyfile(os.path.join(staged, name), target)
        os.utime(target, (time.time() - age_days * 86400,) * 2)

    for value, age_days in ((1, 0), (2, 30)):
        arrive(value, age_days)
        append_stream(file_stream(spark).schema("id long").parquet(source), os.path.join(work, "out"),
                      os.path.join(work, "checkpoint")).awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(os.path.join(work, "out")).collect()) == [1, 2]


def _merge(spark, rows, batch, path, buckets=4):
    df = spark.createDataFrame(rows, "k int, at int, v string")
    merge_batch(spark, df, batch, path, ["k"], ["at"], df.schema, buckets=buckets)
    return df.schema


def test_merge_replayed_after_a_lost_bucket(spark, monkeypatch):
    from pitwall.streaming import merge

    path = os.path.join(tempfile.mkdtemp(prefix="pitwall-merge-"), "table")
    _merge(spark, [(k, 0, "old") for k in range(16)], 0, path)
    replace = merge._replace_buckets

    def stop_part_way(merged, target):
        # Made-up crash: a bucket is deleted and its replacement never arrives.
        shutil.move(os.path.join(target, "bucket=1"), target + "_gone")
        raise RuntimeError("stopped")

    batch = [(k, 1, "new") for k in range(8)]
    monkeypatch.setattr(merge, "_replace_buckets", stop_part_way)
    with pytest.raises(RuntimeError):
        _merge(spark, batch, 1, path)
    monkeypatch.setattr(merge, "_replace_buckets", replace)
    schema = _merge(spark, batch, 1, path)
    got = {r.k: r.v for r in read_merged(spark, path, schema).collect()}
    assert got == {k: "new" if k < 8 else "old" for k in range(16)}


def test_merge_into_an_empty_folder_and_with_other_buckets(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pitwall-merge-"), "table")
    os.makedirs(path)
    schema = _merge(spark, [(1, 0, "a")], 0, path)
    assert read_merged(spark, path, schema).count() == 1
    with pytest.raises(ValueError, match="4 buckets, not 8"):
        _merge(spark, [(1, 1, "b")], 1, path, buckets=8)


def test_merge_orders_a_batch_by_columns_that_are_not_stored(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pitwall-merge-"), "table")
    schema = spark.createDataFrame([], "k int, at int, v string").schema
    for batch, at in enumerate((0, 0, 1)):
        rows = [(k, at, f"{batch}{place}", place) for k in (1, 2, None) for place in (1, 3, 2)]
        merge_batch(spark, spark.createDataFrame(rows, "k int, at int, v string, place int"), batch, path, ["k"], ["at"],
                    schema, buckets=4, batch_order=["at", "place"])
    assert {r.k: r.v for r in read_merged(spark, path, schema).collect()} == {1: "23", 2: "23", None: "23"}


def test_each_request_is_sent_once(spark):
    calls = tempfile.mkdtemp(prefix="pitwall-calls-")

    def transport(url, timeout):
        # Made-up API: every call leaves a file, and the body tells the calls apart.
        handle, name = tempfile.mkstemp(dir=calls)
        os.close(handle)
        return 200, f'{{"call": "{name}"}}'

    requests = spark.createDataFrame([(i, "2024", "1") for i in range(6)], "request_id long, season string, round string")
    folder = os.path.join(tempfile.mkdtemp(prefix="pitwall-land-"), "landing")
    landed = fetch.land_payloads(fetch.fetch_payloads(requests, "http://api", transport=transport), folder).collect()
    assert len(landed) == len(os.listdir(calls)) == len(os.listdir(folder)) == len({r.landed_path for r in landed}) == 6


def test_integer_text_ends_with_a_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("1 ",)], "t string")
    assert [r[0] for r in rows.select(is_int_text("t")).collect()] == [True, False, True, False]

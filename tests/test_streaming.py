"""Incremental ingest, fan-out and merges: reruns add nothing, new files add only their rows,
and merged tables equal the batch result whatever the arrival order and batch split."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import curated, flatten
from pitwall.streaming.flows import (
    CHILDREN,
    await_all,
    fan_out,
    ingest_landing,
    ingest_lookup,
    read_lookup_rows,
)
from pitwall.streaming.merge import merge_stream, read_merged
from pitwall.streaming.sinks import read_file_records
from tests.builders import golden_payloads, payload, raw_df, result

PAYLOAD_KEYS = [f.name for f in schemas.PAYLOAD.fields]


def _body(p: dict) -> str:
    def enc(v):
        if isinstance(v, dt.datetime):
            return v.isoformat()
        return v
    return json.dumps({k: p[k] for k in PAYLOAD_KEYS}, default=enc)


def _land(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_landing_ingest_is_incremental(spark):
    work = tempfile.mkdtemp(prefix="pitwall-landing-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(landing, ".keep", "")
    table, ckpt = os.path.join(work, "raw"), os.path.join(work, "ck")

    def run():
        q = ingest_landing(read_file_records(spark, landing, glob="*.json"), table, ckpt, "https://api.example.test")
        await_all([q])
        return spark.read.schema(schemas.RAW_RACE).parquet(table) if os.path.exists(table) else None

    first = run()
    assert first is None or first.count() == 0          # an empty folder is a valid start
    p1, p2 = golden_payloads()[:2]
    # Made-up landed files, one with a deliberately unreadable line and one partial .tmp file.
    _land(landing, "2024_1_1000.json", _body(p1))
    _land(landing, "2024_2_2000.json", _body(p2) + "\n" + "not json at all\n\n")
    _land(landing, "2024_3_3000.json.tmp", _body(p1))
    assert run().count() == 3                          # two payloads and one unreadable line
    assert run().count() == 3                          # a rerun adds nothing
    _land(landing, "2024_1_4000.json", "[" + _body(p1) + "," + _body(p2) + "]")
    rows = run()
    assert rows.count() == 5                           # the array line gives one row per element
    lineage = {r.file_path.rsplit("/", 1)[-1]: (r.season_requested, r.round_requested, r.source_url)
               for r in rows.collect()}
    assert lineage["2024_1_4000.json"] == ("2024", "1", "https://api.example.test/2024/1/race")
    unreadable = rows.where(F.col("api").isNull() & F.col("races").isNull() & F.col("season").isNull())
    assert unreadable.count() == 1


def test_lookup_ingest_rejects_bad_headers(spark):
    work = tempfile.mkdtemp(prefix="pitwall-lookup-")
    folder = os.path.join(work, "lookup")
    os.makedirs(folder)
    _land(folder, "00_initial_load.csv", "circuit_Id,track_type\r\nalpha,permanent\r\nbeta, street \r\n\r\n")
    _land(folder, "01_incremental_load_001.csv", "track_type,circuit_Id\nstreet,gamma\n")
    table, rejects, ckpt = (os.path.join(work, n) for n in ("rows", "rejects", "ck"))

    def run():
        await_all([ingest_lookup(read_file_records(spark, folder, glob="*.csv", body_col="content"),
                                 table, rejects, ckpt)])
        return read_lookup_rows(spark, table)

    rows = run()
    assert sorted((r.circuit_id, r.track_type) for r in rows.collect()) == [("alpha", "permanent"),
                                                                          ("beta", " street ")]
    assert [r.file_path.rsplit("/", 1)[-1] for r in spark.read.parquet(rejects).collect()] == \
        ["01_incremental_load_001.csv"]
    assert run().count() == 2                          # rerun adds nothing
    _land(folder, "02_incremental_load_002.csv", "circuit_Id,track_type\nalpha,hybrid\n")
    assert run().count() == 3


def _stage_batches(spark, rows, folder, batches):
    """Writes the given payload rows as several Parquet files (one per batch) for a stream."""
    df = raw_df(spark, rows)
    for i, part in enumerate(batches):
        df.where(F.col("file_path").isin(part)).coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))


@pytest.mark.parametrize("order", ["forward", "backward", "replayed"])
def test_upserts_equal_batch_result(spark, order):
    rows = golden_payloads() + [payload(5, 2024, "r2", "2024-03-09", "beta", "1:28.0", [
        result("cy", "Cy", "blue", "5", 10.0, birthday="1999-01-02")])]
    paths = [r["file_path"] for r in rows]
    batches = {"forward": [[p] for p in paths], "backward": [[p] for p in reversed(paths)],
               "replayed": [paths[:3], paths[1:], paths[2:4]]}[order]
    work = tempfile.mkdtemp(prefix="pitwall-merge-")
    src = os.path.join(work, "src")
    _stage_batches(spark, rows, src, batches)

    def stream():
        return (spark.readStream.schema(schemas.RAW_RACE).option("maxFilesPerTrigger", 1)
                .parquet(src).drop("part"))

    fact_schema = flatten.race_results(raw_df(spark, [])).schema
    await_all([merge_stream(spark, stream(), flatten.race_results, os.path.join(work, "fact"),
                            os.path.join(work, "ck_fact"), ["race_id", "driver_id"], curated.FACT_ORDER,
                            fact_schema)])
    merged = read_merged(spark, os.path.join(work, "fact"), fact_schema).withColumnRenamed(
        "load_date_time", "refreshed_at").select(*curated.FACT_COLUMNS)
    expected = curated.fact_results(flatten.race_results(raw_df(spark, rows)))
    assert sorted(merged.collect()) == sorted(expected.collect())

    drv_schema = flatten.race_drivers(raw_df(spark, [])).schema
    await_all([merge_stream(spark, stream(), flatten.race_drivers, os.path.join(work, "dim"),
                            os.path.join(work, "ck_dim"), ["driver_id"], curated.DIM_ORDER, drv_schema)])
    dims = read_merged(spark, os.path.join(work, "dim"), drv_schema).select(*curated.DRIVER_COLUMNS)
    assert sorted(dims.collect()) == sorted(curated.dim_drivers(flatten.race_drivers(raw_df(spark, rows))).collect())


def test_fan_out_children_keep_own_progress(spark):
    work = tempfile.mkdtemp(prefix="pitwall-fanout-")
    src = os.path.join(work, "raw")
    rows = golden_payloads()
    raw_df(spark, rows[:2]).write.parquet(os.path.join(src, "a"))
    targets = {n: (os.path.join(work, n), os.path.join(work, "ck", n)) for n in CHILDREN}

    def raw():
        return spark.readStream.schema(schemas.RAW_RACE).option("recursiveFileLookup", True).parquet(src)

    await_all(fan_out(raw, targets))
    assert spark.read.parquet(targets["race_results_unnested"][0]).count() == 6
    raw_df(spark, rows[2:]).write.parquet(os.path.join(src, "b"))
    await_all(fan_out(raw, targets))
    await_all(fan_out(raw, targets))
    counts = {n: spark.read.parquet(p).count() for n, (p, _) in targets.items()}
    assert counts == {"race_results_unnested": 9, "race_drivers": 9, "race_teams": 9, "race_circuits": 4}


def test_direct_json_and_strict_csv_readers(spark):
    from pitwall.operators import lookup
    from pitwall.streaming.sinks import read_csv_stream, read_json_stream

    work = tempfile.mkdtemp(prefix="pitwall-readers-")
    landing, csvs = os.path.join(work, "landing"), os.path.join(work, "csv")
    os.makedirs(landing)
    os.makedirs(csvs)
    p1 = golden_payloads()[0]
    _land(landing, "2024_1_1.json", _body(p1) + "\nnot json\n")
    df = read_json_stream(spark, landing, schemas.PAYLOAD, streaming=False)
    assert df.count() == 2 and df.where("races IS NULL").count() == 1
    assert df.select("file_path").first()[0].endswith("2024_1_1.json")
    assert flatten.race_results(df.withColumn("load_date_time", F.current_timestamp())).count() == 3

    schema = "circuit_Id string, track_type string"
    _land(csvs, "a.csv", "circuit_Id,track_type\nalpha,street\n")
    assert read_csv_stream(spark, csvs, schema, streaming=False).count() == 1
    _land(csvs, "b.csv", "track_type,circuit_Id\nstreet,beta\n")
    with pytest.raises(Exception):
        read_csv_stream(spark, csvs, schema, streaming=False).collect()
    assert lookup.EXPECTED_HEADER == "circuit_Id,track_type"


def test_jobs_stream_folder_shaped_tables(spark):
    from pitwall.plans import jobs

    root = tempfile.mkdtemp(prefix="pitwall-folder-tables-")
    raw_df(spark, golden_payloads()).repartition(3).write.parquet(os.path.join(root, "race_payloads.parquet"))
    counts = {r.table_name: r.rows for r in jobs.stream_fan_out(spark, root).collect()}
    assert counts == {"race_results_unnested": 9, "race_drivers": 9, "race_teams": 9, "race_circuits": 4}
    fact = jobs.upsert_fact_results(spark, root)
    assert fact.count() == 7

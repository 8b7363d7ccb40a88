"""Command line: ``python -m pitwall`` or ``spark-submit pitwall/__main__.py``.

    fetch    fetch one race, or every request of a stored table, into the landing folder
    race     fetch one race, take it in with a scheduled run, and show its results
    backfill fetch the races that the warehouse still lacks, and take them in
    validate dry run: build every flow and view and check schemas, reading and writing nothing
    run      one scheduled run over a landing folder and a lookup folder
    refresh  full refresh of some or all datasets, then a run
    sql      a SELECT over the stored datasets, each under its own name
    job      one named job over a folder of stored input tables, written as Parquet
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.backfill import gap_requests, missing_rounds
from pitwall.plans import jobs, pipeline
from pitwall.session import build_session
from pitwall.schemas import FETCH_REQUEST, LANDED_FILE, LOOKUP_FILE
from pitwall.sources import fetch
from pitwall.streaming.sinks import path_exists, read_file_records


def _job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and list(inspect.signature(f).parameters) == ["spark", "root"])


def _fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetches and lands the requested races; one row per outcome with the number of requests."""
    if args.requests:
        requests = spark.read.schema(FETCH_REQUEST).parquet(args.requests)
    else:
        requests = spark.createDataFrame([(1, args.season, args.round)], "request_id long, season string, round string")
    return _land(requests, args)


def _land(requests: DataFrame, args: argparse.Namespace) -> DataFrame:
    landed = fetch.land_payloads(fetch.fetch_payloads(requests, args.base_url), args.landing)
    # Grouping runs every task once; showing rows directly would send only the first requests.
    return landed.groupBy(F.coalesce("error", F.lit("landed")).alias("outcome")).count()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("validate", "run", "refresh", "race", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=name != "validate")
        p.add_argument("--landing", required=True, help="folder of landed payload files (*.json)")
        p.add_argument("--lookup", required=True, help="folder of track-type lookup files (*.csv)")
        p.add_argument("--base-url", required=True, help="results API base URL, for lineage")
        if name == "race":
            p.add_argument("--season", required=True)
            p.add_argument("--round", required=True)
        if name == "backfill":
            p.add_argument("--last-round", type=int, default=40, help="the most rounds that a season can have")
        if name == "refresh":
            p.add_argument("datasets", nargs="*", help=f"any of {', '.join(pipeline.DATASETS)}; all when empty")
    f = sub.add_parser("fetch")
    f.add_argument("--season")
    f.add_argument("--round")
    f.add_argument("--requests", help="Parquet table of requests (request_id, season, round) instead of one race")
    f.add_argument("--landing", required=True, help="folder to write the payload files to")
    f.add_argument("--base-url", required=True, help="results API base URL")
    q = sub.add_parser("sql")
    q.add_argument("query")
    q.add_argument("--warehouse", required=True)
    q.add_argument("--out", help="where to write the result as Parquet; without it the first rows are shown")
    j = sub.add_parser("job")
    j.add_argument("name", choices=_job_names())
    j.add_argument("--root", required=True, help="folder holding {table}.parquet inputs")
    j.add_argument("--out", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    if args.command == "fetch" and not args.requests and not (args.season and args.round):
        parser.error("fetch needs --season and --round, or --requests")

    spark = build_session(app=f"pitwall-{args.command}", master=args.master)
    if args.command == "job":
        getattr(jobs, args.name)(spark, args.root).write.mode("errorifexists").parquet(args.out)
        return
    if args.command == "fetch":
        _fetch(spark, args).show(truncate=False)
        return
    if args.command == "sql":
        pipeline.register_datasets(spark, args.warehouse)
        result = spark.sql(args.query)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(truncate=False)
        return

    def records(path: str, glob: str, body_col: str, schema):
        # A dry run neither creates a missing folder nor fails on it: it checks the flows
        # against an empty set of file records instead.
        if args.command == "validate" and not path_exists(spark, path):
            return lambda: spark.createDataFrame([], schema)
        return lambda: read_file_records(spark, path, glob=glob, body_col=body_col)

    kwargs = dict(
        landing=records(args.landing, "*.json", "body", LANDED_FILE),
        lookup_files=records(args.lookup, "*.csv", "content", LOOKUP_FILE),
        base_url=args.base_url)
    if args.command == "validate":
        for dataset, schema in pipeline.validate(spark, **kwargs).items():
            print(f"{dataset}: {schema}")
        return
    wh = pipeline.Warehouse(spark, args.warehouse)
    if args.command == "race":
        args.requests = None
        _fetch(spark, args).show(truncate=False)
    if args.command == "backfill":
        gaps = missing_rounds(wh.read_stream_table("raw_race"))
        _land(gap_requests(gaps, args.last_round), args).show(truncate=False)
    if args.command != "refresh":
        counts = pipeline.run_incremental(spark, args.warehouse, **kwargs)
    else:
        counts = pipeline.full_refresh(spark, args.warehouse, datasets=args.datasets or None, **kwargs)
    counts.show(len(pipeline.DATASETS), truncate=False)
    if args.command == "race":
        results = wh.read_view("fact_race_results").where(
            (F.col("season_year").cast("string") == args.season) & (F.col("race_round").cast("string") == args.round))
        place = F.col("driver_race_final_position").try_cast("int").asc_nulls_last()
        results.orderBy(place).select("race_name", "driver_id", "team_id", "driver_race_final_position",
                                      "driver_race_points").show(100, truncate=False)


if __name__ == "__main__":
    main()

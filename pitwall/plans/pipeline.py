"""The scheduled pipeline run and full refresh over a warehouse folder.

Layout: every dataset lives under ``{warehouse}/{name}/gen={g}``. Streaming tables
keep their data and checkpoint inside the generation; materialized views write
each refresh to a new ``snapshot=<ms>`` folder and readers take the newest
complete one, because a Parquet overwrite is not atomic. A full refresh starts a
new generation (new output and new checkpoint together, cascading to streaming
children), so it never deletes or alters earlier outputs, landed files or lookup
files, and never fetches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import curated, lookup, summaries
from pitwall.sources.tables import file_stream
from pitwall.streaming.flows import (
    CHILDREN,
    await_all,
    fan_out,
    ingest_landing,
    ingest_lookup,
    read_lookup_rows,
)
from pitwall.streaming.sinks import list_dirs, materialize, read_materialized, read_stored

STREAMING_TABLES = ["raw_race", "circuit_track_type", *CHILDREN]
VIEWS = ["dim_drivers", "dim_teams", "dim_circuits", "fact_race_results", "driver_performance_summary",
         "team_performance_summary", "circuit_summary"]
DATASETS = [*STREAMING_TABLES, *VIEWS]
# Refreshing a streaming table also refreshes the streaming tables fed from it.
STREAM_CHILDREN = {"raw_race": list(CHILDREN)}


class Warehouse:
    """Paths of the pipeline's datasets under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def generation(self, name: str) -> int:
        gens = [int(d[4:]) for d in list_dirs(self.spark, f"{self.root}/{name}") if d.startswith("gen=")]
        return max(gens) if gens else 0

    def base(self, name: str) -> str:
        return f"{self.root}/{name}/gen={self.generation(name)}"

    def table(self, name: str) -> str:
        return f"{self.base(name)}/data"

    def checkpoint(self, name: str) -> str:
        return f"{self.base(name)}/_checkpoint"

    def new_generation(self, name: str) -> None:
        g = self.generation(name) + 1
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/gen={g}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def materialize(self, name: str, df: DataFrame) -> str:
        return materialize(df, self.base(name))

    def read_view(self, name: str) -> DataFrame:
        return read_materialized(self.spark, self.base(name))

    def read_stream_table(self, name: str) -> DataFrame:
        path = self.table(name)
        if name == "circuit_track_type":
            return read_lookup_rows(self.spark, path)
        empty_raw = self.spark.createDataFrame([], schemas.RAW_RACE)
        schema = schemas.RAW_RACE if name == "raw_race" else CHILDREN[name](empty_raw).schema
        # An explicit schema lets a table that has received no rows yet read as empty.
        return read_stored(self.spark, path, schema)


def run_incremental(spark: SparkSession, warehouse: str, landing: Callable[[], DataFrame],
                    lookup_files: Callable[[], DataFrame], base_url: str,
                    history: Callable[[], DataFrame] | None = None) -> DataFrame:
    """One scheduled run: ingest new landed and lookup files, extend the four child tables,
    then recompute dimensions, fact and summaries from the full history.

    ``landing`` and ``lookup_files`` build streams of file records; ``history`` optionally
    streams raw rows loaded before this warehouse existed, fed to the children alongside
    the warehouse's own raw table. Returns the row count of every dataset."""
    wh = Warehouse(spark, warehouse)
    # 1. Roots: only files not yet recorded in each checkpoint are read.
    roots = [
        ingest_landing(landing(), wh.table("raw_race"), wh.checkpoint("raw_race"), base_url),
        ingest_lookup(lookup_files(), wh.table("circuit_track_type"),
                      f"{wh.base('circuit_track_type')}/rejected", wh.checkpoint("circuit_track_type")),
    ]
    await_all(roots)

    # 2. Children: one flow each over the raw stream, each with its own progress.
    def raw_stream() -> DataFrame:
        own = file_stream(spark).schema(schemas.RAW_RACE).parquet(wh.table("raw_race"))
        return own.unionByName(history()) if history is not None else own

    targets = {name: (wh.table(name), wh.checkpoint(name)) for name in CHILDREN}
    await_all(fan_out(raw_stream, targets))

    # 3. Views: recomputed from the full history of the child tables.
    results = wh.read_stream_table("race_results_unnested")
    drivers = curated.dim_drivers(wh.read_stream_table("race_drivers"))
    teams = curated.dim_teams(wh.read_stream_table("race_teams"))
    track = lookup.latest_track_type(wh.read_stream_table("circuit_track_type"))
    views = {
        "dim_drivers": drivers,
        "dim_teams": teams,
        "dim_circuits": curated.dim_circuits(wh.read_stream_table("race_circuits"), track),
        "fact_race_results": curated.fact_results(results),
    }
    materialize_concurrently(wh, views)
    fact = wh.read_view("fact_race_results")
    d, t, c = wh.read_view("dim_drivers"), wh.read_view("dim_teams"), wh.read_view("dim_circuits")
    now = F.current_timestamp()
    materialize_concurrently(wh, {
        "driver_performance_summary": summaries.driver_summary(fact, d, t, now),
        "team_performance_summary": summaries.team_summary(fact, t, now),
        "circuit_summary": summaries.circuit_summary(fact, c, now),
    })
    return dataset_counts(wh)


def materialize_concurrently(wh: Warehouse, views: dict[str, DataFrame]) -> None:
    """Write independent views at the same time: each is its own Spark job, submitted from
    its own thread, so the scheduler overlaps their stages on the cluster."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(views))) as pool:
        futures = [pool.submit(wh.materialize, name, df) for name, df in views.items()]
        for f in futures:
            f.result()


def validate(spark: SparkSession, landing: Callable[[], DataFrame], lookup_files: Callable[[], DataFrame],
             base_url: str) -> dict[str, str]:
    """Dry run: build every flow and view of a scheduled run and check their schemas.

    Only analysis runs (the streams are defined, never started; views are planned over
    empty inputs), so nothing is read or written. Returns each dataset's schema; raises
    when a flow's output does not match its table's declared schema."""
    from pitwall.operators.ingest import parse_landed_files
    from pitwall.streaming.flows import LOOKUP_ROWS
    from pitwall.streaming.sinks import check_schema

    check_schema(parse_landed_files(landing(), base_url), schemas.RAW_RACE)
    files = lookup_files()
    rows = lookup.track_type_rows(files).select(*[f.name for f in LOOKUP_ROWS.fields])
    check_schema(rows, LOOKUP_ROWS)
    raw = spark.createDataFrame([], schemas.RAW_RACE)
    out = {"raw_race": schemas.RAW_RACE.simpleString(), "circuit_track_type": LOOKUP_ROWS.simpleString()}
    children = {name: transform(raw) for name, transform in CHILDREN.items()}
    out.update({name: df.schema.simpleString() for name, df in children.items()})
    fact = curated.fact_results(children["race_results_unnested"])
    drivers = curated.dim_drivers(children["race_drivers"])
    teams = curated.dim_teams(children["race_teams"])
    circuits = curated.dim_circuits(children["race_circuits"], lookup.latest_track_type(
        spark.createDataFrame([], LOOKUP_ROWS)))
    views = {
        "dim_drivers": drivers, "dim_teams": teams, "dim_circuits": circuits, "fact_race_results": fact,
        "driver_performance_summary": summaries.driver_summary(fact, drivers, teams),
        "team_performance_summary": summaries.team_summary(fact, teams),
        "circuit_summary": summaries.circuit_summary(fact, circuits),
    }
    out.update({name: df.schema.simpleString() for name, df in views.items()})
    return out


def register_datasets(spark: SparkSession, warehouse: str, names: Iterable[str] = DATASETS) -> None:
    """Make the current state of datasets temporary views of their names, for use in SQL."""
    wh = Warehouse(spark, warehouse)
    for name in names:
        (wh.read_view(name) if name in VIEWS else wh.read_stream_table(name)).createOrReplaceTempView(name)


def dataset_counts(wh: Warehouse) -> DataFrame:
    """Row count and generation of every dataset's current state, as one lazy plan
    (a union of per-dataset aggregates that Spark runs when the result is used)."""
    parts = []
    for name in DATASETS:
        df = wh.read_view(name) if name in VIEWS else wh.read_stream_table(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(wh.generation(name)).cast("long").alias("generation"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, warehouse: str, landing: Callable[[], DataFrame],
                 lookup_files: Callable[[], DataFrame], base_url: str,
                 datasets: Iterable[str] | None = None,
                 history: Callable[[], DataFrame] | None = None) -> DataFrame:
    """Rebuild the named datasets (all when None) from retained inputs, then run.

    A streaming table restarts with a new generation of output and checkpoint, and so
    do its streaming children; views are recomputed on every run anyway."""
    wh = Warehouse(spark, warehouse)
    chosen = list(DATASETS if datasets is None else datasets)
    unknown = set(chosen) - set(DATASETS)
    if unknown:
        raise ValueError(f"unknown datasets: {sorted(unknown)}")
    reset = set()
    for name in chosen:
        if name in STREAMING_TABLES:
            reset.add(name)
            reset.update(STREAM_CHILDREN.get(name, []))
    for name in sorted(reset):
        wh.new_generation(name)
    return run_incremental(spark, warehouse, landing, lookup_files, base_url, history)

"""Driver, team and circuit summaries that follow new files without recomputing all history.

Everything is a stored table keyed by its business key, kept between runs:

    fact, drivers, teams, circuits, track_types   the newest row per key
    driver_performance_summary, ...               one row per group, with the run that last wrote it

A run merges its new rows into the first five, notes which drivers, teams and circuits they
touch, and aggregates the results of these alone. All other groups keep their numbers; only
their names are held against the dimensions, so that a renamed team reaches old seasons too.
A summary row is written only if it differs, and keeps its ``refreshed_at`` otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructType

from pitwall import schemas
from pitwall.operators import curated, flatten, summaries
from pitwall.operators.ingest import parse_landed_files
from pitwall.operators.lookup import track_type_rows
from pitwall.streaming.flows import LOOKUP_ROWS
from pitwall.streaming.merge import configured_buckets, merge_batch, read_merged
from pitwall.streaming.sinks import foreach_batch_stream, path_exists, write_batch_idempotent


class Summary(NamedTuple):
    """How one summary is built: numbers from the fact, attributes from the dimensions."""

    keys: tuple[str, ...]
    touched_by: str
    measure: Callable[[DataFrame], DataFrame]
    describe: Callable[[DataFrame, dict[str, DataFrame]], DataFrame]
    races: str
    counts: tuple[str, ...]


SUMMARIES = {
    "driver_performance_summary": Summary(
        ("season_year", "driver_id", "team_id"), "driver_id", summaries.driver_measures,
        lambda m, dims: summaries.named_driver_summary(m, dims["drivers"], dims["teams"]),
        "races_entered", ("wins", "podiums", "total_points")),
    "team_performance_summary": Summary(
        ("team_id",), "team_id", summaries.team_measures,
        lambda m, dims: summaries.named_team_summary(m, dims["teams"]),
        "races_entered", ("wins", "podiums", "total_points")),
    "circuit_summary": Summary(
        ("circuit_id",), "circuit_id", summaries.circuit_measures,
        lambda m, dims: summaries.described_circuit_summary(m, dims["circuits"]),
        "total_races_held", ()),
}

# Stored rows per business key: how they come from payloads, their key and the order that picks the newest.
KEYED = {
    "fact": (flatten.race_results, ["race_id", "driver_id"], curated.FACT_ORDER),
    "drivers": (flatten.race_drivers, ["driver_id"], curated.DIM_ORDER),
    "teams": (flatten.race_teams, ["team_id"], curated.DIM_ORDER),
    "circuits": (flatten.race_circuits, ["circuit_id"], curated.DIM_ORDER[:-1]),
}
LOOKUP_ORDER = ["load_date_time", "file_path", "line_number"]


def _differs(before: Column, after: Column, schema: StructType) -> Column:
    """Whether any field differs, numbers with a fraction by more than rounding."""
    out = F.lit(False)
    for field in schema.fields:
        a, b = before.getField(field.name), after.getField(field.name)
        same = a.eqNullSafe(b)
        if isinstance(field.dataType, DoubleType):
            same = same | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        out = out | ~same
    return out


def _at_once(jobs: Iterable[Callable[[], None]]) -> None:
    """Runs independent writes side by side, so that their stages share the cluster."""
    with ThreadPoolExecutor() as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


class SummaryStore:
    """The stored tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        empty = spark.createDataFrame([], schemas.RAW_RACE)
        self.schemas = {name: rows(empty).schema for name, (rows, _, _) in KEYED.items()}
        nothing = {name: spark.createDataFrame([], s) for name, s in self.schemas.items()}
        dims = nothing | {"circuits": curated.dim_circuits(nothing["circuits"], spark.createDataFrame([], LOOKUP_ROWS))}
        for name, summary in SUMMARIES.items():
            rows = summary.describe(summary.measure(nothing["fact"]), dims)
            self.schemas[name] = StructType([*rows.schema.fields]).add("change", "string").add("run", "long")
        self.schemas["track_types"] = LOOKUP_ROWS

    def table(self, name: str) -> DataFrame:
        """The rows of a stored table; of a summary also those that say that a group is gone."""
        return read_merged(self.spark, f"{self.root}/{name}", self.schemas[name]).select(*self.schemas[name].names)

    def summary(self, name: str) -> DataFrame:
        """The current rows of a summary."""
        return self.table(name).where("change != 'removed'").drop("change", "run")

    def _merge(self, name: str, rows: DataFrame, run: int, keys: Sequence[str], order: Sequence[str],
               batch_order: Sequence[str] | None = None) -> None:
        merge_batch(self.spark, rows, run, f"{self.root}/{name}", keys, order, self.schemas[name],
                    buckets=configured_buckets(self.spark), batch_order=batch_order)

    def add_track_types(self, files: DataFrame, run: int) -> None:
        """Merges lookup files into the track types and brings the circuit summary up to date."""
        self._merge("track_types", track_type_rows(files).where("circuit_id is not null"), run, ["circuit_id"], LOOKUP_ORDER)
        if path_exists(self.spark, f"{self.root}/fact"):
            self._refresh(None, run)

    def add_payloads(self, raw: DataFrame, run: int) -> None:
        """Merges payload rows and brings all summaries up to date. Repeating a run changes nothing.

        ``raw`` is read several times, so it should be stored. With a ``payload_index`` the later of two
        payloads of one file counts as newer."""
        place = ["payload_index"] if "payload_index" in raw.columns else []
        noted = f"{self.root}/touched/run={run}"
        if not path_exists(self.spark, f"{noted}/_SUCCESS"):
            # Noted before the fact changes: a corrected result also touches the team it had before.
            new = flatten.result_ids(raw)
            before = self.table("fact").join(new, ["race_id", "driver_id"], "left_semi").select(*new.columns)
            ids = [F.struct(F.lit(c).alias("column"), F.col(c).alias("id")) for c in ("driver_id", "team_id", "circuit_id")]
            touched = new.unionByName(before).select(F.explode(F.array(*ids)).alias("t")).select("t.*")
            touched.where("id is not null").distinct().write.mode("overwrite").parquet(noted)

        def merge(name: str) -> None:
            rows, keys, order = KEYED[name]
            at = order.index("file_path") + 1
            self._merge(name, rows(raw, place), run, keys, order, [*order[:at], *place, *order[at:]])

        _at_once(lambda name=name: merge(name) for name in KEYED)
        self._refresh(self.spark.read.parquet(noted), run)

    def _refresh(self, touched: DataFrame | None, run: int) -> None:
        """Writes the summary rows that differ from what fact and dimensions now give."""
        dims = {name: self.table(name) for name in ("drivers", "teams")}
        dims["circuits"] = curated.dim_circuits(self.table("circuits"), self.table("track_types"))
        _at_once(lambda name=name: self._refresh_one(name, touched, dims, run) for name in SUMMARIES)

    def _refresh_one(self, name: str, touched: DataFrame | None, dims: dict[str, DataFrame], run: int) -> None:
        summary, before, fact = SUMMARIES[name], self.summary(name), self.table("fact")
        numbers = before.select(*summary.measure(fact).columns)
        if touched is not None:
            ids = touched.where(F.col("column") == summary.touched_by).select(F.col("id").alias(summary.touched_by))
            numbers = numbers.join(ids, summary.touched_by, "left_anti").unionByName(
                summary.measure(fact.join(ids, summary.touched_by, "left_semi")))
        values = StructType([f for f in before.schema.fields if f.name not in summary.keys])
        row, none = F.struct(*values.names), F.lit(None).cast(values)
        # Grouping puts both states of a row side by side, also where a key is NULL.
        both = (before.select(*summary.keys, row.alias("old"), none.alias("new"))
                .unionByName(summary.describe(numbers, dims).select(*summary.keys, none.alias("old"), row.alias("new")))
                .groupBy(*summary.keys).agg(F.max("old").alias("old"), F.max("new").alias("new")))
        compared = StructType([f for f in values.fields if f.name != "refreshed_at"])
        change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                  .when(_differs(F.col("old"), F.col("new"), compared), "changed"))
        rows = both.withColumn("change", change).where("change is not null").select(
            *summary.keys, F.coalesce("new", "old").alias("v"), "change", F.lit(run).cast("long").alias("run"))
        rows = rows.select(*summary.keys, "v.*", "change", "run").withColumn("refreshed_at", F.current_timestamp())
        self._merge(name, rows.select(*self.schemas[name].names), run, summary.keys, ["refreshed_at"])

    def follow_landing(self, landed: DataFrame, load_time: Column | None = None) -> StreamingQuery:
        """Takes in landed files not seen before, all files of one arrival with one load time."""
        def take(batch: DataFrame, number: int) -> None:
            raw = f"{self.root}/raw_race"
            spread = batch.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            write_batch_idempotent(parse_landed_files(spread, "", load_time, numbered=True), raw, number)
            self.add_payloads(self.spark.read.parquet(f"{raw}/batch_id={number}"), 2 * number + 1)

        return foreach_batch_stream(landed, f"{self.root}/_checkpoint/landing", take)

    def follow_lookup(self, files: DataFrame) -> StreamingQuery:
        """Takes in lookup files not seen before."""
        return foreach_batch_stream(files, f"{self.root}/_checkpoint/lookup",
                                    lambda batch, number: self.add_track_types(batch, 2 * number + 2))

    def report(self, run: int) -> DataFrame:
        """Every row of every summary, and whether ``run`` added, changed or removed it."""
        parts = []
        for name, summary in SUMMARIES.items():
            now = F.col("run") == run
            rows = self.table(name).where(now | (F.col("change") != "removed"))
            gone = now & (F.col("change") == "removed")
            numbers = {"races": (summary.races, "long"), **{c: (c if c in summary.counts else None, kind) for c, kind in (
                ("wins", "long"), ("podiums", "long"), ("total_points", "double"))}}
            keys = {c: F.col(c) if c in summary.keys else F.lit(None) for c in ("season_year", "driver_id", "team_id", "circuit_id")}
            parts.append(rows.select(
                F.lit(name).alias("dataset"), *[c.cast("int" if k == "season_year" else "string").alias(k) for k, c in keys.items()],
                F.when(now, F.col("change")).otherwise("unchanged").alias("change"),
                *[F.when(~gone, F.col(c) if c else F.lit(None)).cast(kind).alias(k) for k, (c, kind) in numbers.items()]))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

"""Curated layer: current state per business key, recomputed from full history.

Dimensions follow business time (the race date) so a late-loaded old race never
overwrites newer attributes; the fact follows ingest time so a reload corrects a
result. Every ordering ends in lineage columns (load time, file modification
time, file path, element index) so the winner is the same on every run and in
every partitioning, and repeated history rows cannot change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import int_or_null
from pitwall.operators.latest import latest_by_key

DRIVER_COLUMNS = ["driver_id", "name", "surname", "shortname", "nationality", "birthday", "number",
                  "race_date", "load_date_time"]
TEAM_COLUMNS = ["team_id", "name", "nationality", "first_appearance", "constructors_championships",
                "drivers_championships", "race_date", "load_date_time"]
CIRCUIT_COLUMNS = ["circuit_id", "name", "city", "country", "track_type", "length", "corners",
                   "first_participation_year", "lap_record", "fastest_lap_driver_id",
                   "fastest_lap_team_id", "fastest_lap_year", "race_date", "load_date_time"]
FACT_COLUMNS = ["season_year", "race_id", "driver_id", "team_id", "circuit_id", "race_name",
                "race_round", "race_date", "race_time", "driver_race_grid_position",
                "driver_race_final_position", "driver_race_points", "driver_race_fast_lap",
                "driver_race_gap_with_win_time", "refreshed_at"]

# Business-time order for dimensions; ingest-time order for the fact.
DIM_ORDER = ["race_date", "load_date_time", "file_modification_time", "file_path", "result_index"]
FACT_ORDER = ["load_date_time", "file_modification_time", "file_path", "result_index"]


def _value_tie_break(df: DataFrame, used: list[str]) -> list:
    """A 64-bit hash of the remaining columns. It only decides between rows that tie on
    every lineage column yet differ in content, and keeps that choice the same on every
    run at the cost of one extra sort key (not one per column)."""
    rest = [F.col(c) for c in df.columns if c not in used]
    return [F.xxhash64(*rest)] if rest else []


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The current row of each key with all its columns, the same one on every run."""
    return latest_by_key(rows, keys, order, _value_tie_break(rows, keys + order))


def dim_drivers(drivers: DataFrame) -> DataFrame:
    """Current driver attributes: the row of the most recent race, then most recent load."""
    return newest(drivers, ["driver_id"], DIM_ORDER).select(*DRIVER_COLUMNS)


def dim_teams(teams: DataFrame) -> DataFrame:
    """Current team attributes: the row of the most recent race, then most recent load."""
    return newest(teams, ["team_id"], DIM_ORDER).select(*TEAM_COLUMNS)


def dim_circuits(circuits: DataFrame, track_types: DataFrame) -> DataFrame:
    """Current circuit attributes enriched with the current track type (exact id match).

    ``track_types`` is already one row per circuit id (see ``latest_track_type``), so the
    left join never multiplies circuits; NULL ids never match."""
    latest = newest(circuits, ["circuit_id"], DIM_ORDER[:-1])
    lookup = track_types.where(F.col("circuit_id").isNotNull()).select("circuit_id", "track_type")
    return latest.join(lookup, "circuit_id", "left").select(*CIRCUIT_COLUMNS)


def fact_results(results: DataFrame) -> DataFrame:
    """One current result per (race, driver): the most recently loaded version.

    A driver omitted by a newer load keeps the older result (nothing is deleted)."""
    latest = newest(results, ["race_id", "driver_id"], FACT_ORDER)
    return latest.withColumnRenamed("load_date_time", "refreshed_at").select(*FACT_COLUMNS)


def latest_payload_per_race(raw: DataFrame) -> DataFrame:
    """Per race id: the newest payload file (load time, file time, path) and its number of loads.

    Loads are distinct (file_path, load_date_time) pairs; both measures come from
    one aggregation whose partial step runs before the shuffle."""
    loads = (raw.where(F.col("races.raceId").isNotNull())
             .groupBy(F.col("races.raceId").alias("race_id"), "file_path", "load_date_time")
             .agg(F.max("file_modification_time").alias("file_modification_time")))
    newest = F.max(F.struct("load_date_time", "file_modification_time", "file_path"))
    agg = loads.groupBy("race_id").agg(newest.alias("n"), F.count(F.lit(1)).alias("loads"))
    return agg.select(
        "race_id",
        F.col("n.file_path").alias("latest_file_path"),
        F.col("n.load_date_time").alias("latest_load_date_time"),
        "loads",
    )


def current_classification(raw: DataFrame) -> DataFrame:
    """Each race's results exactly as its latest payload states them.

    The latest payload is the newest by load time, file time and path; of copies stored under one
    file and load time the later file time counts. One scan keeps one row per race and task before
    the shuffle."""
    results = F.arrays_zip(
        F.col("races.results.driver.driverId").alias("driver_id"),
        F.col("races.results.team.teamId").alias("team_id"),
        F.col("races.results.position").alias("position"),
        F.col("races.results.points").alias("points"))
    rows = raw.where(F.col("races.raceId").isNotNull()).select(
        F.col("races.raceId").alias("race_id"), "file_path", "load_date_time", "file_modification_time",
        results.alias("results"))
    chosen = latest_by_key(rows, ["race_id"], ["load_date_time", "file_modification_time", "file_path"],
                           [F.to_json("results")])
    exploded = chosen.select("race_id", "file_path", F.posexplode("results").alias("result_index", "r"))
    return exploded.select(
        "race_id",
        F.col("result_index").cast("int").alias("result_index"),
        F.col("r.driver_id").alias("driver_id"),
        F.col("r.team_id").alias("team_id"),
        F.col("r.position").alias("position"),
        int_or_null(F.col("r.position")).alias("position_int"),
        F.col("r.points").cast("double").alias("points"),
        "file_path",
    )


def stale_fact_results(fact: DataFrame, classification: DataFrame, latest: DataFrame) -> DataFrame:
    """Current fact rows whose driver the race's latest payload no longer lists."""
    listed = classification.where(F.col("driver_id").isNotNull()).select("race_id", "driver_id").distinct()
    stale = fact.where(F.col("race_id").isNotNull()).join(listed, ["race_id", "driver_id"], "left_anti")
    return stale.join(latest.select("race_id", "latest_file_path"), "race_id", "left").select(
        "race_id", "driver_id", "refreshed_at", "latest_file_path")


ATTRIBUTES = ["name", "surname", "shortname", "nationality", "birthday", "number"]


def driver_attribute_history(drivers: DataFrame) -> DataFrame:
    """SCD type 2 view of drivers: one row per maximal run of equal attributes over race dates.

    Runs are found in two stages so that no task holds one driver's whole history:

    1. Rows are cut into chunks (driver, race date, load hour), contiguous ranges of the
       driver's total order. Within a chunk a window keeps only rows whose attributes differ
       from the previous row, plus the chunk's first row; each chunk also reports its last
       attributes.
    2. Across a driver's chunk summaries (far fewer rows), a chunk's first row starts a new
       version only if its attributes differ from the previous chunk's last ones.
    """
    order = ["race_date", "load_date_time", "file_modification_time", "file_path", "result_index"]
    attrs = F.struct(*ATTRIBUTES)
    rows = drivers.where(F.col("driver_id").isNotNull() & F.col("race_date").isNotNull()).select(
        "driver_id", *order, *ATTRIBUTES, attrs.alias("a"),
        F.date_trunc("hour", "load_date_time").alias("load_hour"))
    chunk = ["driver_id", "race_date", "load_hour"]
    in_chunk = Window.partitionBy(*chunk).orderBy(*order[1:])
    marked = rows.select(
        "*", F.lag("a").over(in_chunk).alias("prev"), F.row_number().over(in_chunk).alias("pos"))
    candidates = marked.where((F.col("pos") == 1) | ~F.col("prev").eqNullSafe(F.col("a")))
    seq = F.struct(*order[1:])
    # Summaries come from the window's output, which is already partitioned by chunk.
    summaries = (marked.groupBy(*chunk).agg(F.max_by("a", seq).alias("last_a"))
                 .withColumn("prev_last", F.lag("last_a").over(
                     Window.partitionBy("driver_id").orderBy("race_date", "load_hour")))
                 .select(*chunk, "prev_last"))
    starts = (candidates.join(summaries, chunk, "left")
              .where((F.col("pos") > 1) | F.col("prev_last").isNull() | ~F.col("prev_last").eqNullSafe(F.col("a"))))
    w = Window.partitionBy("driver_id").orderBy(*order)
    versions = starts.select(
        "driver_id", F.row_number().over(w).cast("int").alias("version"),
        F.col("race_date").alias("valid_from"), *ATTRIBUTES)
    vw = Window.partitionBy("driver_id").orderBy("version")
    nxt = F.lead("valid_from").over(vw)
    return versions.select(
        "driver_id", "version", "valid_from",
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *ATTRIBUTES,
    )

"""Audits of the raw history and landing folder: duplicates, reload behaviour, lineage, volume.

All are single-pass aggregations or windows keyed by file, race or day, so the
work is spread by key and pre-aggregated before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import is_json_object, is_json_value, strict_date, utc_day
from pitwall.operators.flatten import element_count
from pitwall.operators.ingest import request_lineage
from pitwall.operators.latest import latest_by_key
from pitwall.schemas import PAYLOAD_FIELDS

PAYLOAD_ROW = [f for f in PAYLOAD_FIELDS]


def all_payload_null() -> Column:
    """True when every payload field is NULL: an unreadable body."""
    cond = F.lit(True)
    for f in PAYLOAD_ROW:
        cond = cond & F.col(f).isNull()
    return cond


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's JSON text with NULL fields named and times to the microsecond."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), options), 256)


def duplicate_landings(landing: DataFrame) -> DataFrame:
    """Files whose body equals another file's body byte for byte.

    Bodies are compared by SHA-256 and length, so only digests and file paths are shuffled.
    Groups are aggregated before the shuffle and joined back, where Spark splits a body landed
    very many times."""
    keyed = landing.where(F.col("body").isNotNull()).select(
        "file_path", F.sha2(F.col("body").cast("binary"), 256).alias("digest"), F.length("body").alias("n"))
    groups = (keyed.groupBy("digest", "n").agg(F.min("file_path").alias("duplicate_of"),
                                               F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    return keyed.join(groups, ["digest", "n"]).select("file_path", "duplicate_of", "copies")


def repeated_history_rows(raw: DataFrame) -> DataFrame:
    """(file, load time) pairs stored on more than one row, and whether the copies are identical.

    One aggregate over a digest per row; whole rows never cross the shuffle."""
    rows = raw.select("file_path", "load_date_time", row_digest(raw.columns).alias("digest"))
    return (rows.groupBy("file_path", "load_date_time")
            .agg(F.count(F.lit(1)).alias("copies"), (F.min("digest") == F.max("digest")).alias("identical"))
            .where(F.col("copies") > 1))


def batch_load_ties(raw: DataFrame) -> DataFrame:
    """Races whose newest load time is shared by two or more files.

    Loads are aggregated per (race, load time) first; the newest of those per race is then
    picked with a top-1 window that is limited on both sides of its shuffle."""
    per_load = (raw.where(F.col("races.raceId").isNotNull())
                .groupBy(F.col("races.raceId").alias("race_id"), "load_date_time", "file_path")
                .agg(F.max("file_modification_time").alias("fmt"))
                .groupBy("race_id", "load_date_time")
                .agg(F.count(F.lit(1)).alias("tied_files"),
                     F.max(F.struct("fmt", "file_path")).getField("file_path").alias("winner_file_path")))
    newest = latest_by_key(per_load, ["race_id"], ["load_date_time"])
    return newest.where(F.col("tied_files") >= 2).select("race_id", "load_date_time", "tied_files",
                                                         "winner_file_path")


def reload_corrections(results: DataFrame) -> DataFrame:
    """Per (race, driver): loads, and how often position or points changed between
    consecutive loads (NULL equals NULL only), with the first and last position.

    Built without a window over a key's whole history: loads are first reduced to one
    row per (race, driver, file, load time) by aggregation; changes are then counted
    inside chunks (race, driver, load hour), contiguous stretches of the load order;
    finally each chunk's first value is compared with the previous chunk's last one
    over the much smaller chunk summaries."""
    keyed = results.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
    value = F.struct(F.col("driver_race_final_position").alias("pos"), F.col("driver_race_points").alias("pts"))
    chunk = ["race_id", "driver_id", "hour"]
    # One exchange on the chunk key serves the per-load reduction, the in-chunk window and
    # the chunk summary below: each only needs rows of one chunk together.
    rows = keyed.select("race_id", "driver_id", "file_path", "load_date_time", "result_index",
                        "file_modification_time", value.alias("v"),
                        F.date_trunc("hour", "load_date_time").alias("hour")).repartition(*chunk)
    per_load = (rows.groupBy(*chunk, "file_path", "load_date_time")
                .agg(F.max_by(F.struct("v", F.col("file_modification_time").alias("fmt")),
                              F.col("result_index")).alias("x"))
                .select(*chunk, "file_path", "load_date_time", "x.v", "x.fmt"))
    order = F.struct("load_date_time", "fmt", "file_path")
    in_chunk = Window.partitionBy(*chunk).orderBy("load_date_time", "fmt", "file_path")
    marked = per_load.withColumn("prev", F.lag("v").over(in_chunk))
    chunks = marked.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(F.col("v"))).alias("changes"),
        F.min_by("v", order).alias("first_v"),
        F.max_by("v", order).alias("last_v"))
    across = Window.partitionBy("race_id", "driver_id").orderBy("hour")
    stitched = chunks.withColumn("prev_last", F.lag("last_v").over(across))
    boundary = F.col("prev_last").isNotNull() & ~F.col("prev_last").eqNullSafe(F.col("first_v"))
    agg = stitched.groupBy("race_id", "driver_id").agg(
        F.sum("loads").alias("loads"),
        (F.sum("changes") + F.count_if(boundary)).alias("changes"),
        F.min_by(F.col("first_v.pos"), F.col("hour")).alias("first_position"),
        F.max_by(F.col("last_v.pos"), F.col("hour")).alias("last_position"))
    return agg.where(F.col("loads") >= 2).select(
        "race_id", "driver_id", F.col("loads").cast("long"), F.col("changes").cast("long"),
        "first_position", "last_position")


def loads_per_race(raw: DataFrame) -> DataFrame:
    """Polling profile per race id: loads, first and last load time, share of all loads."""
    distinct_rows = raw.select(F.col("races.raceId").alias("race_id"), "file_path", "load_date_time").dropDuplicates(
        ["file_path", "load_date_time"])
    per_race = distinct_rows.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("load_date_time").alias("first_load"),
        F.max("load_date_time").alias("last_load"))
    # The grand total is a scalar subquery: computed once, then used as a constant.
    total = distinct_rows.agg(F.count(F.lit(1))).scalar()
    return per_race.select(
        "race_id", "loads", "first_load", "last_load",
        (F.col("loads") / total).cast("double").alias("share"))


def ingest_volume_by_day(raw: DataFrame) -> DataFrame:
    """Files, rows, unreadable rows and result elements loaded per UTC day."""
    return raw.groupBy(utc_day("load_date_time").alias("load_day")).agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(all_payload_null()).alias("unreadable"),
        F.sum(F.coalesce(element_count("races.results.position"), F.lit(0))).cast("long").alias("results"))


def late_loaded_races(raw: DataFrame) -> DataFrame:
    """Payloads whose race is older than the newest race loaded strictly before them.

    "Newest race loaded before" is a prefix maximum over load times, computed as a
    distributed scan: a per-day maximum is carried across days (one row per day), and
    within each day a window over that day's load times adds the earlier loads."""
    dated = raw.select("file_path", "load_date_time", F.col("races.raceId").alias("race_id"),
                       strict_date(F.col("races.date")).alias("race_date")).where(
        F.col("race_date").isNotNull())
    per_load = (dated.groupBy("load_date_time").agg(F.max("race_date").alias("max_date"))
                .withColumn("day", utc_day("load_date_time")))
    per_day = per_load.groupBy("day").agg(F.max("max_date").alias("day_max"))
    days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.select("day", F.max("day_max").over(days).alias("before_day"))
    within = Window.partitionBy("day").orderBy("load_date_time").rowsBetween(Window.unboundedPreceding, -1)
    prior = (per_load.withColumn("within_day", F.max("max_date").over(within))
             .join(before_day, "day")
             .select("load_date_time",
                     F.greatest("within_day", "before_day").alias("newest_prior_race_date")))
    late = dated.join(prior, "load_date_time").where(F.col("race_date") < F.col("newest_prior_race_date"))
    # A file may hold several races; its oldest late one is reported.
    return (late.groupBy("file_path", "load_date_time")
            .agg(F.min(F.struct("race_date", "race_id", "newest_prior_race_date")).alias("r"))
            .select("file_path", "load_date_time", "r.race_id", "r.race_date", "r.newest_prior_race_date"))


def lineage_from_path(raw: DataFrame, base_url: str) -> DataFrame:
    """Requested season, round and URL derived from the landed file name, and disagreement flags.

    Rows stored under one file and load time count as one; any of them that disagrees sets the flag."""
    url, season, rnd = request_lineage(base_url)
    agrees = season.eqNullSafe(F.col("season_requested")) & rnd.eqNullSafe(F.col("round_requested"))
    # Everything but the flag follows from the file name, so one aggregate is all that is shuffled.
    rows = raw.groupBy("file_path", "load_date_time").agg(F.max(~agrees).alias("differs"))
    return rows.select("file_path", "load_date_time", season.alias("path_season"), rnd.alias("path_round"),
                       url.alias("path_source_url"), F.when(season.isNotNull(), F.col("differs")).alias("mismatch"))


def quarantine_reason() -> Column:
    """The first reason a payload row cannot yield a race, NULL when it is usable."""
    circuits, results = element_count("races.circuit.circuitId"), element_count("races.results.position")
    race_id = F.col("races.raceId")
    return (F.when(all_payload_null(), F.lit("unreadable"))
            .when(F.col("races").isNull(), F.lit("no_race"))
            .when(race_id.isNull() | (race_id == ""), F.lit("no_race_id"))
            .when(strict_date(F.col("races.date")).isNull(), F.lit("bad_date"))
            .when(F.coalesce(circuits, F.lit(0)) == 0, F.lit("no_circuit"))
            .when(F.coalesce(results, F.lit(0)) == 0, F.lit("no_results")))


def classify_payloads(raw: DataFrame) -> DataFrame:
    """Raw rows with the quarantine reason attached (NULL when usable)."""
    return raw.withColumn("reason", quarantine_reason())


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """One row per (file, load time) with whether it is quarantined and why."""
    # A file may hold several races; one bad race quarantines it.
    one = classified.groupBy("file_path", "load_date_time").agg(F.min("reason").alias("reason"))
    return one.select("file_path", "load_date_time", F.col("reason").isNotNull().alias("quarantined"), "reason")


def unfetched_requests(valid_requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Valid requests with no payload of the requested season and round (exact text match)."""
    seen = raw.select(F.col("season").cast("string").alias("season"),
                      F.col("races.round").alias("round")).where(
        F.col("season").isNotNull() & F.col("round").isNotNull()).distinct()
    return valid_requests.join(seen, ["season", "round"], "left_anti").select(
        "request_id", "season", "round", "requested_at")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows of each table; one scan and one aggregate over row digests give both."""
    parts = [df.select(row_digest(df.columns).alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
             .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def body_checks(landing: DataFrame) -> DataFrame:
    """Whether each landed body is one JSON object on one line under a .json name, and why not."""
    body = F.col("body")
    parses = is_json_value(body)
    is_object = is_json_object(body)
    lines = F.size(F.filter(F.split(body, r"\r\n|\r|\n", -1), lambda s: s.rlike(r"\S"))).cast("int")
    json_name = F.col("file_path").endswith(".json")
    reason = (F.when(~F.col("json_name"), F.lit("not_json_file"))
              .when(~F.col("parses"), F.lit("not_json"))
              .when(~F.col("is_object"), F.lit("not_object"))
              .when(F.col("line_count") != 1, F.lit("multi_line")))
    staged = landing.select("file_path", parses.alias("parses"), is_object.alias("is_object"),
                            lines.alias("line_count"), json_name.alias("json_name"))
    return staged.withColumn("reason", reason).select(
        "file_path", "parses", "is_object", "line_count", F.col("reason").isNull().alias("accepted"), "reason")

"""Named jobs over a folder of stored input tables.

Every function takes ``(spark, root)``: ``root`` holds the input tables
``race_payloads``, ``landing_files``, ``track_type_files`` and ``fetch_requests``
as ``{root}/{name}.parquet``. Each returns a DataFrame built from those tables,
so its work grows with them. Jobs that stream or merge write their tables and
checkpoints to a new run folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import (approx, audit, backfill, changes, compaction, curated, feed_fields, flatten, lap_records,
                               lookup, recovery, strength, summaries, teammates)
from pitwall.operators.ingest import parse_landed_files
from pitwall.plans import pipeline, questions
from pitwall.plans.summary_store import SummaryStore
from pitwall.session import run_dir
from pitwall.sources import fetch
from pitwall.sources.fetch import is_valid_request
from pitwall.sources.tables import read_table, stream_table
from pitwall.streaming.flows import await_all, fan_out, ingest_landing, ingest_lookup, read_lookup_rows
from pitwall.streaming.merge import merge_stream, read_merged
from pitwall.streaming.sinks import append_stream

# --- shared building blocks ------------------------------------------------------------------


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "race_payloads")


def _lookup_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_type_files")


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return curated.fact_results(flatten.race_results(_raw(spark, root)))


def _dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    return curated.dim_drivers(flatten.race_drivers(_raw(spark, root)))


def _dim_teams(spark: SparkSession, root: str) -> DataFrame:
    return curated.dim_teams(flatten.race_teams(_raw(spark, root)))


def _latest_track(spark: SparkSession, root: str) -> DataFrame:
    return lookup.latest_track_type(lookup.track_type_rows(_lookup_files(spark, root)))


def _dim_circuits(spark: SparkSession, root: str) -> DataFrame:
    return curated.dim_circuits(flatten.race_circuits(_raw(spark, root)), _latest_track(spark, root))


# --- bronze: flattening ----------------------------------------------------------------------


def race_header(spark: SparkSession, root: str) -> DataFrame:
    """Race header fields of every history row, with typed round and date and the result count."""
    return flatten.race_header(_raw(spark, root))


def flatten_race_results(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per result element, with race header, first circuit id and lineage."""
    return flatten.race_results(_raw(spark, root))


def flatten_race_drivers(spark: SparkSession, root: str) -> DataFrame:
    """One driver row per result element, birthday parsed from either feed layout."""
    return flatten.race_drivers(_raw(spark, root))


def flatten_race_teams(spark: SparkSession, root: str) -> DataFrame:
    """One team row per result element, with the feed's field names normalised."""
    return flatten.race_teams(_raw(spark, root))


def flatten_race_circuits(spark: SparkSession, root: str) -> DataFrame:
    """One circuit row per history row from the first circuit element."""
    return flatten.race_circuits(_raw(spark, root))


def parse_birthday(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct birthday text with the date it denotes, the layout used and its count."""
    return flatten.birthday_texts(_raw(spark, root))


def unparsed_birthdays(spark: SparkSession, root: str) -> DataFrame:
    """(driver, birthday text) pairs whose text is not a date in an accepted layout."""
    return flatten.unparsed_birthdays(_raw(spark, root))


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every payload value a strict typed load would reject, with its place."""
    return flatten.cast_failures(_raw(spark, root))


# --- curated ---------------------------------------------------------------------------------


def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Current driver attributes: the row of the most recent race (late old races never win)."""
    return _dim_drivers(spark, root)


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    """Current team attributes: the row of the most recent race."""
    return _dim_teams(spark, root)


def dim_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Current circuit attributes enriched with the current track type."""
    return _dim_circuits(spark, root)


def fact_race_results(spark: SparkSession, root: str) -> DataFrame:
    """One current result per (race, driver): the most recently loaded version."""
    return _fact(spark, root)


def latest_track_type(spark: SparkSession, root: str) -> DataFrame:
    """One current track type per circuit id from the accepted lookup files."""
    return _latest_track(spark, root)


def latest_payload_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Each race's newest payload file and its number of loads."""
    return curated.latest_payload_per_race(_raw(spark, root))


def current_classification(spark: SparkSession, root: str) -> DataFrame:
    """Each race's results exactly as its newest payload lists them."""
    return curated.current_classification(_raw(spark, root))


def stale_fact_results(spark: SparkSession, root: str) -> DataFrame:
    """Current results that a race's newest payload no longer lists."""
    raw = _raw(spark, root)
    latest = curated.latest_payload_per_race(raw)
    return curated.stale_fact_results(_fact(spark, root), curated.current_classification(raw), latest)


def driver_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Driver attribute versions with validity ranges over race dates (SCD type 2)."""
    return curated.driver_attribute_history(flatten.race_drivers(_raw(spark, root)))


def track_type_changes(spark: SparkSession, root: str) -> DataFrame:
    """Track-type changes between consecutive lookup rows of a circuit."""
    return lookup.track_type_changes(lookup.track_type_rows(_lookup_files(spark, root)))


# --- gold ------------------------------------------------------------------------------------


def driver_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per season, driver and team: races, wins, podiums, points, average and best position."""
    return summaries.driver_summary(_fact(spark, root), _dim_drivers(spark, root), _dim_teams(spark, root))


def driver_performance_summary_compat(spark: SparkSession, root: str) -> DataFrame:
    """The driver season summary with the best position as the text minimum."""
    return summaries.driver_summary(_fact(spark, root), _dim_drivers(spark, root), _dim_teams(spark, root),
                                    compat=True)


def team_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per team over all seasons: races, wins, podiums, points, drivers used."""
    return summaries.team_summary(_fact(spark, root), _dim_teams(spark, root))


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """The team summary split by season."""
    return summaries.team_season_summary(_fact(spark, root), _dim_teams(spark, root))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per driver over all seasons: seasons, races, wins, podiums, points, teams, best finish."""
    return summaries.driver_career_summary(_fact(spark, root), _dim_drivers(spark, root))


def circuit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per circuit with results: track type, races held, first and last date, lap record."""
    return summaries.circuit_summary(_fact(spark, root), _dim_circuits(spark, root))


def leaderboard_top_wins(spark: SparkSession, root: str) -> DataFrame:
    """The ten driver seasons with the most wins."""
    return summaries.leaderboard(
        driver_performance_summary(spark, root), "wins", 10,
        ["season_year", "driver_id", "driver_name", "team_id", "team_name", "wins", "podiums", "total_points"])


def leaderboard_top_points(spark: SparkSession, root: str) -> DataFrame:
    """The ten driver seasons with the most points."""
    return summaries.leaderboard(
        driver_performance_summary(spark, root), "total_points", 10,
        ["season_year", "driver_id", "driver_name", "team_id", "team_name", "total_points", "wins"])


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    """The winner of every race according to the current results."""
    return summaries.race_winners(_fact(spark, root))


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Drivers' championship table per season with competition ranking."""
    return summaries.season_standings(_fact(spark, root))


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Constructors' championship table per season: points, wins and standing."""
    return summaries.constructor_standings(_fact(spark, root), _dim_teams(spark, root))


def driver_points_progression(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's points race by race through a season, with the running total."""
    return summaries.driver_points_progression(_fact(spark, root))


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per season: races, rounds, circuits, first and last race date."""
    return summaries.season_calendar(_fact(spark, root))


def points_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Team points against the sum of its drivers' season points."""
    return summaries.points_reconciliation(team_performance_summary(spark, root),
                                           driver_performance_summary(spark, root))


def mid_season_team_moves(spark: SparkSession, root: str) -> DataFrame:
    """Drivers with more than one team in a season, teams in order of first race."""
    return summaries.mid_season_team_moves(_fact(spark, root))


def non_numeric_positions(spark: SparkSession, root: str) -> DataFrame:
    """Status codes and other non-numeric positions in the current results, with counts."""
    return summaries.non_numeric_positions(_fact(spark, root))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Per season, team and pair of teammates: who finished and who started ahead, and their points."""
    return teammates.teammate_head_to_head(_fact(spark, root))


def driver_strength(spark: SparkSession, root: str) -> DataFrame:
    """One strength per driver that best explains who finished ahead of whom among teammates."""
    rated = strength.driver_strengths(teammate_head_to_head(spark, root), run_dir(spark, "driver_strength"))
    names = _dim_drivers(spark, root).select("driver_id", F.col("name").alias("driver_name"))
    return rated.join(names, "driver_id", "left").select("driver_id", "driver_name", "duels", "won", "strength")


def lap_record_progression(spark: SparkSession, root: str) -> DataFrame:
    """Every lap that beat all earlier ones at its circuit, and how long it stood."""
    return lap_records.lap_record_progression(_fact(spark, root))


def driver_track_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's results by type of track, asked in SQL of the stored datasets."""
    wh = pipeline.Warehouse(spark, f"{run_dir(spark, 'driver_track_type_summary')}/warehouse")
    views = {"fact_race_results": _fact(spark, root), "dim_drivers": _dim_drivers(spark, root),
             "dim_circuits": _dim_circuits(spark, root)}
    pipeline.materialize_concurrently(wh, views)
    pipeline.register_datasets(spark, wh.root, views)
    return spark.sql(questions.DRIVERS_BY_TRACK_TYPE)


def fastest_lap_holders(spark: SparkSession, root: str) -> DataFrame:
    """Lap-record holders resolved against the current driver and team dimensions."""
    return summaries.fastest_lap_holders(_dim_circuits(spark, root), _dim_drivers(spark, root),
                                         _dim_teams(spark, root))


def circuits_without_track_type(spark: SparkSession, root: str) -> DataFrame:
    """Current circuits without a track type, and whether the lookup knows them."""
    return summaries.circuits_without_track_type(_dim_circuits(spark, root), _latest_track(spark, root))


def approx_team_drivers_used(spark: SparkSession, root: str) -> DataFrame:
    """Team race and driver counts estimated with mergeable sketches."""
    return approx.approx_team_drivers_used(_fact(spark, root), _dim_teams(spark, root))


def approx_median_finish_position(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median finishing position per season, driver and team."""
    return approx.approx_median_finish_position(_fact(spark, root), _dim_drivers(spark, root),
                                                _dim_teams(spark, root))


def approx_circuit_races_held(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct races and drivers per circuit."""
    return approx.approx_circuit_races_held(_fact(spark, root))


# --- audits ----------------------------------------------------------------------------------


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose body equals another file's body byte for byte."""
    return audit.duplicate_landings(read_table(spark, root, "landing_files"))


def repeated_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows stored more than once, and whether the copies are identical."""
    return audit.repeated_history_rows(_raw(spark, root))


def batch_load_ties(spark: SparkSession, root: str) -> DataFrame:
    """Races whose newest load time is shared by two or more files."""
    return audit.batch_load_ties(_raw(spark, root))


def reload_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Per (race, driver): loads and how often a reload changed position or points."""
    return audit.reload_corrections(flatten.race_results(_raw(spark, root)))


def loads_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Polling profile per race: loads, first and last load, share of all loads."""
    return audit.loads_per_race(_raw(spark, root))


def ingest_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows, unreadable rows and result elements loaded per UTC day."""
    return audit.ingest_volume_by_day(_raw(spark, root))


def late_loaded_races(spark: SparkSession, root: str) -> DataFrame:
    """Payloads whose race is older than a race loaded before them."""
    return audit.late_loaded_races(_raw(spark, root))


def lineage_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Requested season, round and URL from each landed file name, with disagreements flagged."""
    return audit.lineage_from_path(_raw(spark, root), fetch.configured_base_url(spark))


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Splits the history into a clean table and a quarantine table (with reasons) under a run
    folder, and returns the per-(file, load) decision."""
    out = run_dir(spark, "quarantine_bad_payloads")
    classified = audit.classify_payloads(_raw(spark, root))
    classified.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/clean")
    classified.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/clean").withColumn("reason", F.lit(None).cast("string")).unionByName(
        spark.read.parquet(f"{out}/quarantine"))
    return audit.quarantine_summary(stored)


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of rounds without results in each season, to fetch next."""
    return backfill.missing_rounds(_raw(spark, root))


def results_changed_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Results that the landed files add to the current ones or correct in them."""
    landed = read_table(spark, root, "landing_files").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return changes.changed_results(flatten.race_results(_raw(spark, root)),
                                   flatten.race_results(parse_landed_files(landed, "")))


def recover_misread_results(spark: SparkSession, root: str) -> DataFrame:
    """Results that the ordinary load of landed files loses or misreads although the body is valid."""
    landed = read_table(spark, root, "landing_files").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return recovery.misread_results(landed)


def compact_payload_history(spark: SparkSession, root: str) -> DataFrame:
    """Splits the history into the loads that current datasets come from and an archive of all others,
    and returns what each load still supplies."""
    out = run_dir(spark, "compact_payload_history")
    raw = _raw(spark, root)
    compaction.load_usage(raw).write.parquet(f"{out}/usage")
    usage = spark.read.parquet(f"{out}/usage")
    compaction.split_history(raw, usage, f"{out}/compacted", f"{out}/archive")
    return usage


def unfetched_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid fetch requests with no payload of the requested season and round."""
    requests = read_table(spark, root, "fetch_requests").where(is_valid_request())
    return audit.unfetched_requests(requests, _raw(spark, root))


def validate_fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch request's validity and the URL it would fetch."""
    return fetch.validate_fetch_requests(read_table(spark, root, "fetch_requests"), fetch.configured_base_url(spark))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows of each input table."""
    names = ["race_payloads", "landing_files", "track_type_files", "fetch_requests"]
    return audit.table_row_counts({n: read_table(spark, root, n) for n in names})


def validate_payload_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed body is one JSON object on one line under a .json name."""
    return audit.body_checks(read_table(spark, root, "landing_files"))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the landed files that are new, renamed, retyped or gone, measured by the payload schema."""
    return feed_fields.schema_drift(read_table(spark, root, "landing_files"))


# --- lookup quality --------------------------------------------------------------------------


def check_track_type_shape(spark: SparkSession, root: str) -> DataFrame:
    """Lookup files with a wrong header or no data row."""
    return lookup.check_shape(_lookup_files(spark, root))


def check_track_type_unique(spark: SparkSession, root: str) -> DataFrame:
    """Circuit ids on more than one lookup line, within or across files."""
    return lookup.check_unique(lookup.lookup_lines(_lookup_files(spark, root)))


def check_track_type_not_blank(spark: SparkSession, root: str) -> DataFrame:
    """Lookup values that are missing, empty or white space."""
    return lookup.check_not_blank(lookup.lookup_lines(_lookup_files(spark, root)))


def check_track_type_allowed(spark: SparkSession, root: str) -> DataFrame:
    """Lookup rows whose track type is not street, permanent or hybrid."""
    return lookup.check_allowed(lookup.lookup_lines(_lookup_files(spark, root)))


def lookup_rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """Lookup files a strict ingest refuses because the header is not exactly circuit_Id,track_type."""
    return lookup.rejected_lookup_files(_lookup_files(spark, root))


def track_type_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One pass/fail row per lookup file over all four checks."""
    return lookup.quality_report(_lookup_files(spark, root))


# --- streaming and merges --------------------------------------------------------------------


def ingest_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed-file records into a raw payload table (exactly once) and return it."""
    out = run_dir(spark, "ingest_landing_files")
    base = fetch.configured_base_url(spark)
    landed = stream_table(spark, root, "landing_files")
    await_all([ingest_landing(landed, f"{out}/raw_race", f"{out}/_checkpoint", base)])
    return spark.read.schema(schemas.RAW_RACE).parquet(f"{out}/raw_race")


def stream_landing_to_results(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed files through parsing and unnesting straight into a results table."""
    out = run_dir(spark, "stream_landing_to_results")
    landed = stream_table(spark, root, "landing_files")
    # Parsing is CPU-bound; spread the new file records over the shuffle partitions first.
    landed = landed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    results = flatten.race_results(parse_landed_files(landed, ""))
    await_all([append_stream(results, f"{out}/race_results", f"{out}/_checkpoint")])
    return spark.read.parquet(f"{out}/race_results")


def ingest_track_type_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream lookup files into the lookup table, rejecting files with a wrong header."""
    out = run_dir(spark, "ingest_track_type_files")
    files = stream_table(spark, root, "track_type_files")
    await_all([ingest_lookup(files, f"{out}/track_types", f"{out}/rejected", f"{out}/_checkpoint")])
    return read_lookup_rows(spark, f"{out}/track_types").select("circuit_id", "track_type", "load_date_time",
                                                                "file_path")


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Feed the raw table as one stream into four appended child tables, each with its own
    checkpoint; returns each child's row count."""
    out = run_dir(spark, "stream_fan_out")
    targets = {name: (f"{out}/{name}", f"{out}/_checkpoint/{name}") for name in pipeline.CHILDREN}
    await_all(fan_out(lambda: stream_table(spark, root, "race_payloads"), targets))
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name, (path, _) in targets.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def upsert_fact_results(spark: SparkSession, root: str) -> DataFrame:
    """Merge streamed result batches into a stored fact keyed by (race, driver)."""
    out = run_dir(spark, "upsert_fact_results")
    stored_schema = flatten.race_results(spark.createDataFrame([], schemas.RAW_RACE)).schema
    q = merge_stream(spark, stream_table(spark, root, "race_payloads"), flatten.race_results,
                     f"{out}/fact", f"{out}/_checkpoint", ["race_id", "driver_id"], curated.FACT_ORDER,
                     stored_schema)
    await_all([q])
    stored = read_merged(spark, f"{out}/fact", stored_schema)
    return stored.withColumnRenamed("load_date_time", "refreshed_at").select(*curated.FACT_COLUMNS)


def upsert_dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Merge streamed driver batches into a stored driver dimension (race date first)."""
    out = run_dir(spark, "upsert_dim_drivers")
    stored_schema = flatten.race_drivers(spark.createDataFrame([], schemas.RAW_RACE)).schema
    q = merge_stream(spark, stream_table(spark, root, "race_payloads"), flatten.race_drivers,
                     f"{out}/dim", f"{out}/_checkpoint", ["driver_id"], curated.DIM_ORDER, stored_schema)
    await_all([q])
    return read_merged(spark, f"{out}/dim", stored_schema).select(*curated.DRIVER_COLUMNS)


def refresh_touched_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Summaries over the history, brought up to date after all landed files arrive: what that changed."""
    store = SummaryStore(spark, f"{run_dir(spark, 'refresh_touched_summaries')}/store")
    await_all([store.follow_lookup(stream_table(spark, root, "track_type_files"))])
    store.add_payloads(_raw(spark, root), run=0)
    await_all([store.follow_landing(stream_table(spark, root, "landing_files"))])
    return store.report(run=1)


def run_incremental(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled run into a new warehouse: the stored history seeds the child tables,
    landed files and lookup files are ingested, then views are recomputed."""
    out = run_dir(spark, "run_incremental")
    base = fetch.configured_base_url(spark)
    return pipeline.run_incremental(
        spark, f"{out}/warehouse",
        landing=lambda: stream_table(spark, root, "landing_files"),
        lookup_files=lambda: stream_table(spark, root, "track_type_files"),
        base_url=base,
        history=lambda: stream_table(spark, root, "race_payloads"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A first run, then a full refresh of every dataset from the retained inputs."""
    out = run_dir(spark, "full_refresh")
    base = fetch.configured_base_url(spark)
    kwargs = dict(
        landing=lambda: stream_table(spark, root, "landing_files"),
        lookup_files=lambda: stream_table(spark, root, "track_type_files"),
        base_url=base,
        history=lambda: stream_table(spark, root, "race_payloads"))
    pipeline.run_incremental(spark, f"{out}/warehouse", **kwargs)
    return pipeline.full_refresh(spark, f"{out}/warehouse", datasets=None, **kwargs)

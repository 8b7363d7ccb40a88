"""Requested races from end to end: fetch, land, ingest, and the results that came of it.

Every step leaves a table or folder under one run folder, so a request can be followed
from its outcome to the file it landed as and on to its results:

    landing/    one new file per accepted body
    outcomes/   what became of each request
    raw_race/   the payload rows of the landed files
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators.flatten import race_results
from pitwall.operators.latest import latest_by_key
from pitwall.sources import fetch
from pitwall.streaming.flows import await_all, ingest_landing
from pitwall.streaming.sinks import read_file_records, read_stored


def _landed_name(path: str) -> Column:
    """A landed file's name; paths that the file source reports are escaped as in a URL."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def run_requests(requests: DataFrame, base_url: str, folder: str, transport: fetch.Transport | None = None,
                 concurrency: int = 8, passed: Sequence[str] = ()) -> None:
    """Sends each valid request once, lands the accepted bodies and ingests them into ``folder``.

    A body is accepted if it is one JSON object on one line. A request that fails is noted with its
    reason and stops no other."""
    spark = requests.sparkSession
    fetched = fetch.fetch_payloads(requests, base_url, transport, concurrency, passed=passed)
    fetch.land_payloads(fetched, f"{folder}/landing", one_line=True).write.parquet(f"{folder}/outcomes")
    landed = read_file_records(spark, f"{folder}/landing", glob="*.json")
    await_all([ingest_landing(landed, f"{folder}/raw_race", f"{folder}/_checkpoint", base_url)])


def request_outcomes(requests: DataFrame, folder: str) -> DataFrame:
    """Every request with the file it landed as, or the reason why it did not."""
    outcomes = requests.sparkSession.read.schema(fetch.LANDED).parquet(f"{folder}/outcomes")
    reason = F.when(~fetch.is_valid_request(), F.lit("season or round is missing")).otherwise(F.col("error"))
    return (requests.select("request_id", "season", "round", "requested_at")
            .join(outcomes.select("request_id", "landed_path", "error"), "request_id", "left")
            .select("request_id", "season", "round", "requested_at", "landed_path", reason.alias("reason")))


def requested_results(requests: DataFrame, folder: str) -> DataFrame:
    """One current result per race and driver of the landed bodies, with the request it comes from.

    Of several requests that return a race the latest one counts (then the greatest ``request_id``), and
    within its body the last result of the driver. Files without a noted outcome, as a task leaves behind
    that was lost and ran again, are not used."""
    spark = requests.sparkSession
    landed = request_outcomes(requests, folder).where("landed_path is not null").select(
        _landed_name("landed_path").alias("file_name"), "request_id", "requested_at",
        F.col("season").alias("season_requested"), F.col("round").alias("round_requested"))
    raw = read_stored(spark, f"{folder}/raw_race", schemas.RAW_RACE)
    escaped = F.replace(_landed_name("file_path"), F.lit("+"), F.lit("%2B"))
    results = race_results(raw).where("race_id is not null and driver_id is not null").withColumn(
        "file_name", F.url_decode(escaped))
    current = latest_by_key(results.join(landed, "file_name"), ["race_id", "driver_id"],
                            ["requested_at", "request_id", "result_index"])
    return current.select(
        "race_id", "driver_id", "season_requested", "round_requested", "season_year", "race_round", "race_date",
        "circuit_id", "team_id", "driver_race_grid_position", "driver_race_final_position", "driver_race_points")

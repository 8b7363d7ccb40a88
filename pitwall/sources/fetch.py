"""Fetch race payloads from the results API and land them as files.

Requests are a table, so a backfill of many races is one Spark job: requests
are spread over ``concurrency`` tasks (the bound on parallel calls to the API)
and each task fetches its share with ``mapInPandas``. Each call has a 30 second
timeout and is not retried; a failure is recorded on its row instead of failing
the job, so an API error never makes Spark re-run the task. If an executor is lost,
Spark re-runs its task, which repeats that task's requests and lands those bodies a
second time under new names; this is harmless because every later layer keeps one
row per key. Landing writes each JSON body to a new file
``{season}_{round}_{epoch_ms}.json`` so a re-fetch never overwrites history and the
landing folder can be replayed.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from pitwall.functions import is_json_object

FETCH_TIMEOUT_SECONDS = 30

# Session setting for the API's base URL, and the example address that stands in for it.
BASE_URL_CONF = "spark.pitwall.baseUrl"
EXAMPLE_BASE_URL = "https://racing-feed.example.test/api"

# Called with the URL, the timeout and one argument for each passed request column.
Transport = Callable[..., tuple[int, str]]

FETCHED = StructType([
    StructField("request_id", LongType(), True),
    StructField("season", StringType(), True),
    StructField("round", StringType(), True),
    StructField("url", StringType(), True),
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("error", StringType(), True),
])

LANDED = StructType([
    StructField("request_id", LongType(), True),
    StructField("season", StringType(), True),
    StructField("round", StringType(), True),
    StructField("landed_path", StringType(), True),
    StructField("error", StringType(), True),
])


def configured_base_url(spark: SparkSession) -> str:
    return spark.conf.get(BASE_URL_CONF, EXAMPLE_BASE_URL).rstrip("/")


def is_valid_request() -> Column:
    """A request needs a non-null, non-empty season and round (values are not trimmed)."""
    s, r = F.col("season"), F.col("round")
    return s.isNotNull() & (s != "") & r.isNotNull() & (r != "")


def request_url(base_url: Column | str) -> Column:
    """``{base}/{season}/{round}/race`` from the request's values exactly as given."""
    base = F.lit(base_url.rstrip("/")) if isinstance(base_url, str) else base_url
    return F.concat(base, F.lit("/"), F.col("season"), F.lit("/"), F.col("round"), F.lit("/race"))


def validate_fetch_requests(requests: DataFrame, base_url: Column | str) -> DataFrame:
    """Every request with its validity and the URL to fetch (NULL when invalid)."""
    valid = is_valid_request()
    return requests.select("request_id", valid.alias("valid"), F.when(valid, request_url(base_url)).alias("url"))


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """One GET; returns (status, body). HTTP errors raise."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8")


def _fetch_partitions(transport: Transport, timeout: float, passed: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, errors = [], [], []
            for url, *values in pdf[["url", *passed]].itertuples(index=False):
                try:
                    status, body = transport(url, timeout, *values)
                    statuses.append(status)
                    bodies.append(body)
                    errors.append(None)
                except urllib.error.HTTPError as e:
                    statuses.append(e.code)
                    bodies.append(None)
                    errors.append(f"HTTP {e.code}")
                except Exception as e:  # connection errors and timeouts are recorded, not retried
                    statuses.append(None)
                    bodies.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            out = pdf[["request_id", "season", "round", "url"]].copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["error"] = errors
            yield out
    return run


def fetch_payloads(requests: DataFrame, base_url: str, transport: Transport | None = None,
                   concurrency: int = 8, timeout: float = FETCH_TIMEOUT_SECONDS,
                   passed: Sequence[str] = ()) -> DataFrame:
    """One fetched body (or error) per valid request; invalid requests are not sent.

    ``passed`` names request columns that the transport needs besides the URL, such as a token."""
    valid = requests.where(is_valid_request()).select(
        F.col("request_id").cast("long"), "season", "round", request_url(base_url).alias("url"), *passed)
    # Requests for one race share a task, so their landed files get different names.
    spread = valid.repartition(concurrency, "season", "round")
    return spread.mapInPandas(_fetch_partitions(transport or http_get, timeout, passed), FETCHED)


def _land_partitions(landing_path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(landing_path)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            paths, errors = [], []
            for season, rnd, body, reason in zip(pdf["season"], pdf["round"], pdf["body"], pdf["reason"]):
                if reason is not None:
                    paths.append(None)
                    errors.append(reason)
                    continue
                try:
                    while True:
                        name = f"{season}_{rnd}_{int(time.time() * 1000)}.json"
                        target = f"{root.rstrip('/')}/{name}"
                        if filesystem.get_file_info(target).type == pafs.FileType.NotFound:
                            break
                        time.sleep(0.002)
                    # Line breaks inside a body would split one document into several lines.
                    text = body.replace("\r", " ").replace("\n", " ")
                    with filesystem.open_output_stream(target) as out:
                        out.write(text.encode("utf-8"))
                    paths.append(target)
                    errors.append(None)
                except Exception as e:
                    paths.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            out = pdf[["request_id", "season", "round"]].copy()
            out["landed_path"] = paths
            out["error"] = errors
            yield out
    return run


def land_payloads(fetched: DataFrame, landing_path: str, one_line: bool = False) -> DataFrame:
    """Write every fetched body that is a JSON object to a new file in the landing folder.

    Bodies that are not JSON objects are not landed and carry the reason. Line breaks within a body
    become spaces; with ``one_line`` a body of several lines is refused instead."""
    usable = F.col("body").isNotNull() & is_json_object("body")
    reason = F.when(~usable, F.coalesce("error", F.lit("body is not a JSON object")))
    if one_line:
        reason = reason.when(F.trim(F.col("body"), F.lit(" \t\r\n")).rlike(r"[\r\n]"), F.lit("body has several lines"))
    # One pass over the fetched rows: a second branch would send every request again.
    return (fetched.select("request_id", "season", "round", "body", reason.alias("reason"))
            .mapInPandas(_land_partitions(landing_path), LANDED))


def backfill_requests(requests: DataFrame) -> DataFrame:
    """Every (season, round) from the earliest to the latest requested season and up to the
    highest requested round, one row each; generated per season with ``sequence``."""
    numeric = requests.where(F.col("season").rlike(r"^[0-9]+$") & F.col("round").rlike(r"^[0-9]+$")).select(
        F.col("season").cast("int").alias("s"), F.col("round").cast("int").alias("r"))
    bounds = numeric.agg(F.min("s").alias("lo"), F.max("s").alias("hi"), F.max("r").alias("top"))
    seasons = bounds.select(F.explode(F.sequence("lo", "hi")).alias("s"), "top")
    pairs = seasons.select("s", F.explode(F.sequence(F.lit(1), "top")).alias("r"))
    return pairs.select(
        (F.col("s").cast("long") * 1000 + F.col("r")).alias("request_id"),
        F.col("s").cast("string").alias("season"), F.col("r").cast("string").alias("round"))

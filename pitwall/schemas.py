"""Fixed schemas: payloads are never schema-inferred.

The race payload schema mirrors the results API document. Every field is
nullable. Points are read as double so half points survive, and the team's
first-season field keeps the feed's own spelling (``firstAppareance``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(name: str) -> StructField:
    return StructField(name, StringType(), True)


def _l(name: str) -> StructField:
    return StructField(name, LongType(), True)


CIRCUIT = StructType([
    _s("circuitId"), _s("circuitLength"), _s("circuitName"), _s("city"), _l("corners"),
    _s("country"), _s("fastestLapDriverId"), _s("fastestLapTeamId"), _l("fastestLapYear"),
    _l("firstParticipationYear"), _s("lapRecord"), _s("url"),
])

DRIVER = StructType([
    _s("birthday"), _s("driverId"), _s("name"), _s("nationality"), _l("number"),
    _s("shortName"), _s("surname"), _s("url"),
])

TEAM = StructType([
    _l("constructorsChampionships"), _l("driversChampionships"), _l("firstAppareance"),
    _s("nationality"), _s("teamId"), _s("teamName"), _s("url"),
])

RESULT = StructType([
    StructField("driver", DRIVER, True), _s("fastLap"), _s("grid"),
    StructField("points", DoubleType(), True), _s("position"), _s("retired"),
    StructField("team", TEAM, True), _s("time"),
])

RACE = StructType([
    StructField("circuit", ArrayType(CIRCUIT, True), True), _s("date"), _s("raceId"),
    _s("raceName"), StructField("results", ArrayType(RESULT, True), True), _s("round"),
    _s("time"), _s("url"),
])

# The payload document as the API returns it.
PAYLOAD = StructType([
    _s("api"), _l("limit"), _l("offset"), StructField("races", RACE, True), _l("season"),
    _l("total"), _s("url"),
])

PAYLOAD_FIELDS = [f.name for f in PAYLOAD.fields]

# One row per landed payload, with request lineage and ingest stamps.
RAW_RACE = StructType([
    _s("file_path"), *PAYLOAD.fields, _s("source_url"), _s("season_requested"),
    _s("round_requested"), StructField("load_date_time", TimestampType(), True),
    StructField("file_modification_time", TimestampType(), True),
])

# A landed file as a record: its path, modification time and whole text.
LANDED_FILE = StructType([
    _s("file_path"), StructField("modification_time", TimestampType(), True), _s("body"),
])

# A lookup CSV file as a record.
LOOKUP_FILE = StructType([
    _s("file_path"), StructField("modification_time", TimestampType(), True), _s("content"),
])

# A request to fetch one race.
FETCH_REQUEST = StructType([
    StructField("request_id", LongType(), True), _s("season"), _s("round"),
    StructField("requested_at", TimestampType(), True),
])

# Rows of the track-type lookup after ingest.
TRACK_TYPE = StructType([
    _s("circuit_id"), _s("track_type"), StructField("load_date_time", TimestampType(), True),
    _s("file_path"),
])

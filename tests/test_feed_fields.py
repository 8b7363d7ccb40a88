"""Fields of landed bodies against the payload schema, by rows written out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from pitwall import schemas
from pitwall.operators import feed_fields
from tests.builders import UTC

SCHEMA = T.StructType([
    T.StructField("season", T.LongType()), T.StructField("url", T.StringType()), T.StructField("api", T.StringType()),
    T.StructField("races", T.StructType([T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("points", T.DoubleType())])))]))])

# Bodies made up for the test: two laid out differently, then a list, two documents, no JSON, a partial file.
BODIES = [
    ("a.json", '{"season": 1, "url": null, "races": {"results": [{"points": 1}, [{"points": "2"}], 3, {"Points": 1e9}]}}'),
    ("b.json", '\n{"races": {"results": []},\n "season": "x", "season": 2, "s\\u0065e": true, "URL": {"k": NULL}}'.replace("NULL", "null")),
    ("c.json", '[{"season": 1}]'), ("d.json", '{"season": 1}\n{"season": 1}'), ("e.json", '{"season": NaN}'),
    ("f.json.tmp", '{"season": 1}'), ("g.json", ""), ("h.json", None), ("i.json", '{"season": ' + "9" * 5000 + "}"),
]


def test_every_status(spark):
    day = {name: dt.datetime(2024, 1, i + 1, tzinfo=UTC) for i, (name, _) in enumerate(BODIES)}
    landed = spark.createDataFrame([(n, day[n], b) for n, b in BODIES], schemas.LANDED_FILE)
    rows = feed_fields.schema_drift(landed, SCHEMA).collect()
    got = {(r.field, r.json_type): (r.status, r.files, r.first_seen and r.first_seen.day, r.last_seen and r.last_seen.day)
           for r in rows}
    assert len(got) == len(rows) and got == {
        ("season", "number"): ("expected", 3, 1, 9), ("url", "null"): ("expected", 1, 1, 1),
        ("races", "object"): ("expected", 2, 1, 2), ("races.results", "array"): ("expected", 2, 1, 2),
        ("races.results.points", "number"): ("expected", 1, 1, 1), ("races.results.points", "string"): ("wrong_type", 1, 1, 1),
        ("races.results.Points", "number"): ("other_case", 1, 1, 1), ("see", "boolean"): ("unknown", 1, 2, 2),
        ("URL", "object"): ("other_case", 1, 2, 2), ("URL.k", "null"): ("unknown", 1, 2, 2),
        ("api", None): ("missing", 0, None, None)}


def test_no_files(spark):
    rows = feed_fields.schema_drift(spark.createDataFrame([], schemas.LANDED_FILE)).collect()
    assert {r.status for r in rows} == {"missing"} and len(rows) == len(feed_fields.schema_fields(schemas.PAYLOAD))


def test_odd_names():
    assert feed_fields.body_fields('{"\\ud800": 1}') == {("?", "number")}
    assert feed_fields.body_fields('{"a":' * 100_000) == set()

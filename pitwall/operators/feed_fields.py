"""The fields that the results feed really sends, against the fixed payload schema.

The typed load drops unknown fields and turns mistyped ones into NULL without a word.
Here every landed body is read as it is, each of its fields becomes one small row, and
those rows are counted before they are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from pitwall import schemas

FIELD_TYPES = ArrayType(StructType([StructField("field", StringType()), StructField("json_type", StringType())]))
JSON_TYPES = {str: "string", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _no_constant(text: str):
    raise ValueError(f"{text} is not JSON")


def body_fields(body: str | None) -> set[tuple[str, str]]:
    """Path and JSON type of every field of the body; none unless the whole body is one JSON object.

    A path joins the names from the root by dots. Arrays add no part to it, and their elements are no
    fields themselves. Of a name repeated in one object the last value counts."""
    try:
        # Only the type of a number matters; as floats, numbers may have any length.
        value = json.loads(body, parse_int=float, parse_constant=_no_constant)
    except (TypeError, ValueError, RecursionError):
        return set()
    if not isinstance(value, dict):
        return set()
    found, open_values = set(), [("", value)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, list):
            open_values += [(path, item) for item in value if isinstance(item, (dict, list))]
            continue
        for name, item in value.items():
            field = f"{path}.{name}" if path else name
            found.add((field, JSON_TYPES[type(item)]))
            if isinstance(item, (dict, list)):
                open_values.append((field, item))
    # Half of a surrogate pair, which JSON can escape, is no character that a table can hold.
    return {(field.encode("utf-8", "replace").decode(), kind) for field, kind in found}


@F.pandas_udf(FIELD_TYPES)
def _fields_of_bodies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for bodies in batches:
        yield bodies.map(lambda body: [{"field": f, "json_type": t} for f, t in body_fields(body)])


def schema_fields(kind: DataType, path: str = "") -> dict[str, str]:
    """Path and JSON type of every field of a schema, named as in ``body_fields``."""
    if isinstance(kind, ArrayType):
        return schema_fields(kind.elementType, path)
    found = {}
    for field in kind.fields if isinstance(kind, StructType) else []:
        name, inner = f"{path}.{field.name}" if path else field.name, field.dataType
        found[name] = ("object" if isinstance(inner, StructType) else "array" if isinstance(inner, ArrayType)
                       else "string" if isinstance(inner, StringType) else "number")
        found |= schema_fields(inner, name)
    return found


def schema_drift(landed: DataFrame, schema: StructType = schemas.PAYLOAD) -> DataFrame:
    """One row per field and JSON type that landed files hold, and one per schema field that none holds.

    ``landed`` has ``file_path``, ``modification_time`` and ``body``; files without a .json name or whose
    body is not one JSON object count for nothing. ``status`` is 'expected' (null fits any type),
    'wrong_type', 'other_case' (the schema has the name in other ASCII letter case), 'unknown' or 'missing'."""
    known = schema_fields(schema)
    sent = (landed.where(F.col("file_path").endswith(".json"))
            .select("modification_time", F.explode(_fields_of_bodies("body")).alias("f"))
            .select("f.field", "f.json_type", "modification_time", F.lit(1).alias("file")))
    # The schema's own fields take part as rows of no file, so that one pass also tells the missing ones.
    listed = landed.sparkSession.createDataFrame([(f,) for f in known], "field string").select(
        "field", F.lit(None).cast("string").alias("json_type"), F.lit(None).cast("timestamp").alias("modification_time"),
        F.lit(0).alias("file"))
    counted = sent.unionByName(listed).groupBy("field", "json_type").agg(
        F.sum("file").alias("files"), F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"))
    held = F.count("json_type").over(Window.partitionBy("field")) > 0
    counted = counted.withColumn("held", held).where(F.col("json_type").isNotNull() | ~F.col("held"))

    types = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    expected = F.try_element_at(types, F.col("field"))
    any_case = F.translate("field", UPPER, LOWER).isin(sorted({f.translate(str.maketrans(UPPER, LOWER)) for f in known}))
    status = (F.when(F.col("json_type").isNull(), "missing")
              .when(expected.isNotNull(), F.when((F.col("json_type") == "null") | (F.col("json_type") == expected), "expected")
                    .otherwise("wrong_type"))
              .when(any_case, "other_case").otherwise("unknown"))
    return counted.select("field", "json_type", status.alias("status"), "files", "first_seen", "last_seen")

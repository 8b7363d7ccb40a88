"""A second, tolerant reading of landed files whose results the ordinary load loses.

The ordinary load takes every line as a document, knows field names by their exact case
and turns mistyped values into NULL. The second reading takes the whole body, whatever
its line breaks, and mends names and numbers by the payload schema before the same typed
parser and the same unnesting see it. Both readings come from one scan of the files.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StringType, StructType

from pitwall import schemas
from pitwall.operators.flatten import race_results

NUMBER = re.compile(r"\s*-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\s*")

COMPARED = ["season_year", "race_id", "race_round", "race_date", "circuit_id", "driver_id", "team_id",
            "driver_race_final_position", "driver_race_points"]


class _Object(list):
    """The fields of a JSON object as (name, value) pairs, repeated names included."""


class _Number(str):
    """A JSON number as it was written."""


def _no_constant(text: str):
    raise ValueError(f"{text} is not JSON")


def _as_number(text: str):
    number = float(text)
    return text if not math.isfinite(number) else int(number) if number.is_integer() else number


class _Mending:
    """Rewrites one document by the payload schema and notes whether anything had to change."""

    def __init__(self):
        self.needed = False

    def fields(self, pairs: _Object, kind: StructType) -> dict:
        names, out, exact = {f.name.lower(): f for f in kind.fields}, {}, set()
        for name, item in pairs:
            field = names.get(name.lower())
            if field is None:
                continue  # the typed parser knows no such field
            self.needed |= name != field.name
            # The exact name wins over other spellings, wherever they stand.
            if name == field.name or field.name not in exact:
                out[field.name] = self.value(item, field.dataType)
            if name == field.name:
                exact.add(name)
        return out

    def value(self, value, kind: DataType | None):
        if isinstance(value, _Object):
            if isinstance(kind, StructType):
                return self.fields(value, kind)
            return {name: self.value(item, None) for name, item in value}
        if isinstance(value, list):
            return [self.value(item, kind.elementType if isinstance(kind, ArrayType) else None) for item in value]
        if isinstance(value, _Number):
            if isinstance(kind, StringType):
                return str(value)  # the text of a number stays as it was written
            return float(value) if not value.lstrip("-").isdigit() else int(value)
        if isinstance(value, str) and isinstance(kind, (LongType, DoubleType)) and NUMBER.fullmatch(value):
            self.needed = True
            return _as_number(value)
        return value


def mended_body(body: str | None) -> str | None:
    """The body with names and numbers as the payload schema has them; None unless it is one JSON object."""
    mending = _Mending()
    try:
        value = json.loads(body, object_pairs_hook=_Object, parse_constant=_no_constant, parse_int=_Number,
                           parse_float=_Number)
        if not isinstance(value, _Object):
            return None
        mended = json.dumps(mending.fields(value, schemas.PAYLOAD))
    except (TypeError, ValueError, OverflowError, RecursionError):
        return None
    return mended if mending.needed else body


@F.pandas_udf(StringType())
def _mended_bodies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for bodies in batches:
        yield bodies.map(mended_body)


def misread_results(landed: DataFrame) -> DataFrame:
    """Results whose values the tolerant reading has and the ordinary load loses or misreads.

    ``landed`` has ``file_path``, ``modification_time`` and ``body``. Files whose body is not one JSON
    object give no rows, nor do results that both readings agree on."""
    # Declared nondeterministic, Spark evaluates the mending once and not again for the filter below.
    lines = F.filter(F.split("body", r"\r\n|\r|\n", -1), lambda line: line.rlike(r"\S"))
    files = (landed.where(F.col("file_path").endswith(".json"))
             .select("file_path", "modification_time", "body", _mended_bodies.asNondeterministic()("body").alias("mended"))
             .where(F.col("mended").isNotNull()))
    document = F.struct(F.lit(True).alias("mended"), F.col("mended").alias("text"))
    ordinary = F.transform(lines, lambda line: F.struct(F.lit(False).alias("mended"), line.alias("text")))
    docs = files.select("file_path", "modification_time", F.explode(F.concat(F.array(document), ordinary)).alias("d"))
    payloads = (docs.withColumn("p", F.explode(F.from_json("d.text", ArrayType(schemas.PAYLOAD, True))))
                .select("file_path", F.col("modification_time").alias("file_modification_time"),
                        F.lit(None).cast("timestamp").alias("load_date_time"), "p.*", F.col("d.mended").alias("mended")))
    values = F.struct(*COMPARED)
    found = race_results(payloads, carry=["mended"]).groupBy("file_path", "result_index").agg(
        F.max(F.when(F.col("mended"), values)).alias("mended"),
        F.max(F.when(~F.col("mended"), values)).alias("ordinary"))
    problem = F.when(F.col("ordinary").isNull(), "not_loaded").otherwise("misread")
    return (found.where(F.col("mended").isNotNull() & ~F.col("mended").eqNullSafe(F.col("ordinary")))
            .select("file_path", "result_index", problem.alias("problem"),
                    *[F.col(f"mended.{c}").alias(c) for c in COMPARED]))

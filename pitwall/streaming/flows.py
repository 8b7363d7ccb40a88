"""The pipeline's incremental flows: landing -> raw, lookup files -> lookup, raw -> four children.

Each flow is a Structured Streaming query with its own checkpoint. Run with an
``availableNow`` trigger, a flow processes exactly the files or rows it has not
seen and stops, which is how a scheduled run picks up only new input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from pitwall import schemas
from pitwall.operators import flatten
from pitwall.operators.ingest import parse_landed_files
from pitwall.operators.lookup import rejected_lookup_files, track_type_rows
from pitwall.streaming.sinks import (
    append_stream,
    foreach_batch_stream,
    path_exists,
    write_batch_idempotent,
)

# Rows of the lookup table as stored: the ingest columns plus the line they came from.
LOOKUP_ROWS = StructType([*schemas.TRACK_TYPE.fields, StructField("line_number", IntegerType(), True)])

# The four child tables fed from the raw payload stream.
CHILDREN: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "race_results_unnested": flatten.race_results,
    "race_drivers": flatten.race_drivers,
    "race_teams": flatten.race_teams,
    "race_circuits": flatten.race_circuits,
}


def ingest_landing(landed: DataFrame, raw_path: str, checkpoint: str, base_url: str,
                   available_now: bool = True, parse_parallelism: int | None = None) -> StreamingQuery:
    """Append raw payload rows parsed from newly landed files.

    A file source packs many small landed files into few partitions (up to
    ``spark.sql.files.maxPartitionBytes`` each), while JSON parsing is CPU-bound. The new
    file records of each batch are therefore spread over ``parse_parallelism`` tasks
    before parsing; only the batch's new bodies move, never the history. The default is
    ``spark.sql.shuffle.partitions``: adaptive execution does not coalesce partitions
    inside micro-batches, and each task writes one output file, so the number should
    match a run's volume rather than the cluster's core count. Pass 1 to keep the
    source partitioning."""
    n = parse_parallelism or int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = landed.repartition(n) if n > 1 else landed
    return append_stream(parse_landed_files(spread, base_url), raw_path, checkpoint,
                         schema=schemas.RAW_RACE, available_now=available_now, query_name=None)


def ingest_lookup(lookup_files: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append rows of accepted lookup files; record files whose header is wrong.

    Both outputs are written per micro-batch into ``batch_id=N`` partitions, so a
    replayed batch replaces its own rows instead of appending them twice."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_idempotent(track_type_rows(batch), table_path, batch_id)
            write_batch_idempotent(rejected_lookup_files(batch), rejects_path, batch_id)
        finally:
            batch.unpersist()

    return foreach_batch_stream(lookup_files, checkpoint, handler, available_now=available_now)


def read_lookup_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored lookup rows (without the batch partition column)."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], LOOKUP_ROWS)
    return spark.read.parquet(table_path).select(*[f.name for f in LOOKUP_ROWS.fields])


def fan_out(raw: Callable[[], DataFrame], targets: Mapping[str, tuple[str, str]],
            transforms: Mapping[str, Callable[[DataFrame], DataFrame]] = CHILDREN,
            available_now: bool = True) -> dict[str, StreamingQuery]:
    """Start one append flow per child table over the same raw stream.

    ``raw`` builds a fresh streaming DataFrame per child so each child keeps its own
    progress in its own checkpoint; ``targets`` maps child name to (path, checkpoint)."""
    queries = {}
    for name, (path, checkpoint) in targets.items():
        queries[name] = append_stream(transforms[name](raw()), path, checkpoint, available_now=available_now)
    return queries


def await_all(queries: Mapping[str, StreamingQuery] | list[StreamingQuery]) -> None:
    """Wait for sibling flows, then surface the first failure."""
    qs = list(queries.values()) if isinstance(queries, Mapping) else list(queries)
    for q in qs:
        q.awaitTermination()
    for q in qs:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def stamp(df: DataFrame, name: str = "refreshed_at") -> DataFrame:
    """Add the run's timestamp column."""
    return df.withColumn(name, F.current_timestamp())

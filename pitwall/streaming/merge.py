"""Merge micro-batches into a stored table keyed by business key (upsert).

The stored table is Parquet partitioned by ``bucket = pmod(xxhash64(keys), buckets)``.
Each micro-batch:

1. reduces its own rows to the winner per key;
2. reads only the buckets it touches (partition pruning) and keeps, per key, the winner
   of stored and incoming rows under the table's total order;
3. writes that result, bucket by bucket, to a batch-specific staging folder, then replaces
   just those buckets with a dynamic partition overwrite.

The first batch has nothing to be merged with and is written in one pass.

Per-batch cost follows the buckets a batch touches, not the table size. The merge is
idempotent (the winner of a set of rows does not change when rows repeat), so a batch
replayed after a failure at any step, including between staging and overwrite,
produces the same table. An overwrite that stopped part way may have removed buckets
already, so a replay that finds the complete staged result writes that again instead of
merging anew. The number of buckets is stored beside the table and may not change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from pitwall.operators.latest import latest_by_key
from pitwall.streaming.sinks import foreach_batch_stream, path_exists

BUCKET = "bucket"
# Session setting for the number of hash buckets of merged tables; size it so a bucket holds
# about a gigabyte of the stored table (a batch rewrites only the buckets it touches).
BUCKETS_CONF = "spark.pitwall.mergeBuckets"
DEFAULT_BUCKETS = 64


def configured_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))


def bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _remove(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table's current rows (empty when nothing was merged yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _discard(spark: SparkSession, stage: str) -> None:
    """Remove a staged result, its marker first, so that a part of it never counts as complete."""
    _remove(spark, f"{stage}/_SUCCESS")
    _remove(spark, stage)


def _replace_buckets(merged: DataFrame, path: str) -> None:
    """Overwrite just the buckets of ``merged``, whose rows already lie together by bucket."""
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def _check_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    """Record the table's number of buckets on first use and refuse another one later."""
    note = f"{path.rstrip('/')}_buckets"
    if not path_exists(spark, f"{note}/_SUCCESS"):
        spark.range(buckets, buckets + 1).write.mode("overwrite").parquet(note)
    stored = spark.read.schema("id long").parquet(note).first()[0]
    if stored != buckets:
        raise ValueError(f"{path} is stored in {stored} buckets, not {buckets}")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, keys: Sequence[str],
                order_by: Sequence[str], schema: StructType, buckets: int = 64,
                staging: str | None = None, batch_order: Sequence[str] | None = None) -> None:
    """Upsert one batch into the bucketed table at ``path``.

    ``batch_order`` picks the winner within the batch where that takes columns that are not stored."""
    cols = [f.name for f in schema.fields]
    with_bucket = StructType([*schema.fields, StructField(BUCKET, IntegerType())])
    _check_buckets(spark, path, buckets)
    # The merge reads the buckets it replaces, so it is staged before the overwrite.
    stage = f"{staging or path.rstrip('/') + '_staging'}/batch_id={batch_id}"
    if path_exists(spark, f"{stage}/_SUCCESS"):
        _replace_buckets(spark.read.schema(with_bucket).parquet(stage), path)
        _discard(spark, stage)
        return
    rest = [F.col(c) for c in cols if c not in (*keys, *order_by)]
    tie = [F.xxhash64(*rest)] if rest else []
    not_stored = [c for c in batch_order or () if c not in cols]
    incoming = latest_by_key(batch.select(*cols, *not_stored), keys, batch_order or order_by, tie)
    incoming = incoming.select(*cols, bucket_of(keys, buckets).alias(BUCKET))
    if not path_exists(spark, path):
        _replace_buckets(incoming.repartition(BUCKET), path)
        return
    incoming = incoming.persist()
    try:
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return
        current = (spark.read.schema(with_bucket).parquet(path)
                   .where(F.col(BUCKET).isin(touched)).select(*cols, BUCKET))
        # Brought together by bucket once, for the choice per key as well as for both writes.
        both = current.unionByName(incoming).repartition(BUCKET)
        merged = latest_by_key(both, [BUCKET, *keys], order_by, tie)
        merged.write.mode("overwrite").partitionBy(BUCKET).parquet(stage)
        _replace_buckets(spark.read.schema(with_bucket).parquet(stage), path)
        _discard(spark, stage)  # made by this call
    finally:
        incoming.unpersist()


def merge_stream(spark: SparkSession, stream: DataFrame, transform: Callable[[DataFrame], DataFrame], path: str,
                 checkpoint: str, keys: Sequence[str], order_by: Sequence[str], schema: StructType,
                 available_now: bool = True, buckets: int | None = None) -> StreamingQuery:
    """Continuously upsert ``transform(batch)`` rows into the stored table at ``path``.

    ``buckets`` defaults to the session setting ``spark.pitwall.mergeBuckets`` (64). It must
    stay the same for the life of a stored table. A micro-batch is read once and reduced to one row per
    key before anything is shuffled, and every bucket that it touches is written once."""
    buckets = buckets or configured_buckets(spark)

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, transform(batch), batch_id, path, keys, order_by, schema, buckets=buckets)

    return foreach_batch_stream(stream, checkpoint, handler, available_now=available_now)

"""Streaming sources and sinks with exactly-once output.

* ``append_stream`` uses Spark's file sink: its ``_spark_metadata`` log records
  which files each batch committed, so a batch retried after a failure never
  shows twice, and the checkpoint makes a rerun skip files already read.
* ``write_batch_idempotent`` is for ``foreachBatch`` outputs: each micro-batch
  overwrites its own ``batch_id=N`` partition, so replaying a batch rewrites the
  same rows instead of appending them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pitwall.sources.tables import file_stream


def read_file_records(spark: SparkSession, path: str, glob: str = "*", streaming: bool = True,
                      body_col: str = "body", max_files_per_trigger: int | None = None,
                      create_missing: bool = True) -> DataFrame:
    """Files of a folder as records ``(file_path, modification_time, <body_col>)``.

    Each file is read whole, so multi-line files and arrays keep their structure
    until the parser decides what they hold. A missing folder is created first
    (``create_missing``), so a first run before any file has landed is valid."""
    if create_missing and not path_exists(spark, path):
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    reader = file_stream(spark) if streaming else spark.read
    reader = reader.format("text").option("wholetext", True).option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path)
    return df.selectExpr("_metadata.file_path AS file_path",
                         "_metadata.file_modification_time AS modification_time",
                         f"value AS {body_col}")


def check_schema(df: DataFrame, schema: StructType) -> None:
    """Fail early when a flow's output does not match its table's declared columns and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        raise ValueError(f"output schema {got} does not match declared {want}")


def append_stream(df: DataFrame, path: str, checkpoint: str, schema: StructType | None = None,
                  available_now: bool = True, partition_by: list[str] | None = None,
                  query_name: str | None = None) -> StreamingQuery:
    """Append a streaming DataFrame to a Parquet table with exactly-once file commits."""
    if schema is not None:
        check_schema(df, schema)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def write_batch_idempotent(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing any earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def foreach_batch_stream(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                         available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch with checkpointed progress."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty one with the declared schema when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_json_stream(spark: SparkSession, path: str, schema: StructType, glob: str = "*.json",
                     multi_line: bool = False, mode: str = "PERMISSIVE", streaming: bool = True) -> DataFrame:
    """New JSON files of a folder parsed with a fixed schema, plus their path and modification time.

    One document per line by default (permissive: an unreadable line is an all-NULL row);
    ``multi_line`` reads each file as one document or array."""
    reader = file_stream(spark) if streaming else spark.read
    df = (reader.schema(schema).option("pathGlobFilter", glob).option("multiLine", multi_line)
          .option("mode", mode).json(path))
    return df.select("*", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("file_modification_time"))


def read_csv_stream(spark: SparkSession, path: str, schema: StructType, glob: str = "*.csv",
                    streaming: bool = True) -> DataFrame:
    """New CSV files of a folder with a header, bound to a fixed schema.

    The header must name the schema's columns (``enforceSchema`` off), so a file with
    swapped or renamed columns fails the read instead of silently swapping values."""
    reader = file_stream(spark) if streaming else spark.read
    df = (reader.schema(schema).option("header", True).option("enforceSchema", False)
          .option("pathGlobFilter", glob).csv(path))
    return df.select("*", F.col("_metadata.file_path").alias("file_path"))


def materialize(df: DataFrame, path: str) -> str:
    """Write a view's current result as a new complete snapshot folder under ``path``.

    Readers take the newest snapshot marked complete, so a failed write never replaces a
    good result (a Parquet overwrite in place is not atomic)."""
    import time as _time

    target = f"{path.rstrip('/')}/snapshot={int(_time.time() * 1000)}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_materialized(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot written by ``materialize``."""
    snaps = sorted(int(d[9:]) for d in list_dirs(spark, path)
                   if d.startswith("snapshot=") and path_exists(spark, f"{path}/{d}/_SUCCESS"))
    if not snaps:
        raise FileNotFoundError(f"nothing materialized under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/snapshot={snaps[-1]}")

"""Batch and streaming readers for the pipeline's stored Parquet tables.

Tables are stored by path as ``{root}/{name}.parquet`` (a file or a folder of
part files). Readers pass explicit schemas where they must (streams, empty
sinks) and otherwise let the Parquet footer supply it, so column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pitwall import schemas

RAW_TABLES = ("race_payloads", "landing_files", "track_type_files", "fetch_requests")

RAW_SCHEMAS = {
    "race_payloads": schemas.RAW_RACE,
    "landing_files": schemas.LANDED_FILE,
    "track_type_files": schemas.LOOKUP_FILE,
    "fetch_requests": schemas.FETCH_REQUEST,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Whole stored table as a batch DataFrame."""
    return spark.read.parquet(table_path(root, name))


def file_stream(spark: SparkSession) -> DataStreamReader:
    """A stream reader that takes new files whatever their modification time.

    Spark would skip files more than a week older than the newest one seen, such as files
    restored or copied with their times kept."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream: each new Parquet file under ``root`` named like the
    table is read once. The folder is watched with a name filter so the table may be a single
    file or a set of files appended over time."""
    schema = schema or RAW_SCHEMAS.get(name)
    if schema is None:
        schema = spark.read.parquet(table_path(root, name)).schema
    path = table_path(root, name)
    reader = file_stream(spark).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, base = os.path.split(path)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()

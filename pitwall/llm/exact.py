"""Exact deduplication with streaming state.

Documents arrive as fingerprints (id and SHA-256 of the text). A stateful streaming
aggregation keeps, for every digest ever seen, how many documents had it and the id of
the one that stays, which is also where its content is found. The state lives on disk in
RocksDB, has no expiry and survives restarts through the stream's checkpoint, so later
arrivals are compared with everything before them. Wherever a digest was hit more than
once the full texts are compared, and texts that only share a digest are told apart.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import by_row, stored
from pitwall.session import run_dir

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Many small stores would otherwise reserve megabytes of log space each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold for the block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fingerprints(docs: DataFrame, digest_bits: int = 256) -> DataFrame:
    """``doc_id``, ``text_sha256`` and the leading ``digest_bits`` (a multiple of 4) of it as ``digest``."""
    sha = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return docs.select("doc_id", sha.alias("text_sha256")).withColumn(
        "digest", F.substring("text_sha256", 1, digest_bits // 4))


def update_groups(spark: SparkSession, arrivals: str, state: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Feed fingerprint files not seen before into the state and return all groups.

    ``arrivals`` is a folder of fingerprint files that may grow between calls; ``state`` holds the
    stream's checkpoint and the changed groups of every micro-batch. A repeated micro-batch
    overwrites its own output. The newest row of a digest has its ``keep_id`` (largest id) and
    ``group_size``."""
    def changed(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/groups/batch={number}")

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d").parquet(arrivals)
              .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    with _settings(spark, STATE_ON_DISK):
        query = (stream.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
                 .trigger(availableNow=True).foreachBatch(changed).start())
    query.awaitTermination()
    groups = spark.read.schema(f"digest string, keep_id {schema['doc_id'].dataType.simpleString()}, "
                               "group_size long, batch long").parquet(f"{state}/groups")
    return (groups.groupBy("digest").agg(F.max_by(F.struct("keep_id", "group_size"), "batch").alias("g"))
            .select("digest", "g.keep_id", "g.group_size"))


def different_texts(docs: DataFrame, groups: DataFrame, digest_bits: int) -> DataFrame:
    """Digests whose documents do not all have the text of the one that stays."""
    hits = groups.where("group_size > 1").select("digest", "keep_id")
    digest = F.substring(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256), 1, digest_bits // 4)
    texts = stored(docs.select("doc_id", digest.alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
                   .join(hits, "digest"), "repeated_texts")
    keepers = texts.where("doc_id <=> keep_id").dropDuplicates(["digest"]).select(
        "keep_id", F.col("text").alias("kept_text"))
    return (texts.join(keepers, texts.keep_id.eqNullSafe(keepers.keep_id)).where("text != kept_text")
            .select("digest").distinct())


def exact_duplicates(docs: DataFrame, digest_bits: int = 256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of the documents with equal texts the one with the largest id stays. A null text counts as
    empty. Of rows that repeat an id and its text one stays; a null id stays only where its group has
    no other. An empty table gives an empty result and further columns are not read. Texts of any
    length are only hashed and compared."""
    return by_row(docs.select("doc_id", "text"), lambda rows: _duplicates(rows, digest_bits), ["keep_id"], nulls_first=True)


def _duplicates(docs: DataFrame, digest_bits: int) -> DataFrame:
    """``exact_duplicates`` of rows whose ids are unique."""
    spark = docs.sparkSession
    work = run_dir(spark, "exact_duplicates")
    arrivals = f"{work}/arrivals"
    prints = fingerprints(docs, digest_bits)
    prints.write.parquet(arrivals)
    seen = spark.read.schema(prints.schema).parquet(arrivals)
    groups = stored(update_groups(spark, arrivals, work, prints.schema), "text_groups")
    mixed = stored(different_texts(docs, groups, digest_bits), "mixed_digests")
    if not mixed.isEmpty():
        own = (docs.join(fingerprints(docs, digest_bits).select("doc_id", "digest").distinct().join(mixed, "digest"),
                         "doc_id").withColumn("own", F.coalesce("text", F.lit(""))))
        exact = (own.groupBy("own").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                 .select(F.sha2(F.col("own").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
        whole = seen.join(mixed, "digest", "left_anti").join(groups, "digest")
        found = whole.select("doc_id", "text_sha256", "keep_id", "group_size").unionByName(
            seen.join(mixed, "digest", "left_semi").join(exact, "text_sha256")
            .select("doc_id", "text_sha256", "keep_id", "group_size"))
    else:
        found = seen.join(groups, "digest")
    return found.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))

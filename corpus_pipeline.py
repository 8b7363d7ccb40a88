"""Prepares the documents table for training, stage by stage.

Every stage takes the Parquet output of the one before it: documents of low quality go, of equal
texts one stays, of near duplicates one stays, the sources are mixed to their target weights, and
the mixed texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.encode import encode_documents, word_vocabulary
from pitwall.llm.exact import exact_duplicates
from pitwall.llm.mixing import mixed_documents
from pitwall.llm.near import near_duplicates
from pitwall.llm.neighbours import score_quality
from pitwall.llm.tables import by_row, free_name, stored

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the nearest-neighbour classifier scores at ``LEAST_QUALITY`` or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    score = free_name("score", docs.columns)
    return score_quality(docs, labels, carry=True, name=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group with equal texts."""
    return by_row(docs, lambda rows: rows.join(exact_duplicates(rows).where("kept").select("doc_id"), "doc_id", "left_semi"),
                  nulls_first=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates (five-word shingles, similarity 0.8)."""
    return by_row(docs, lambda rows: rows.join(near_duplicates(rows).where("kept").select("doc_id"), "doc_id", "left_semi"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What a mix of the sources takes of each document; a text taken twice appears twice."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return encode_documents(docs, word_vocabulary())


STAGES = [
    ("keep_good", keep_good),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

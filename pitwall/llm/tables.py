"""Intermediate tables of one run, written to the cluster's shared folder.

A stored table cuts the lineage: later steps read files that every executor
reaches, so losing an executor never repeats the steps before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared work area and read back."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, or a longer one where a column already has it (in any case)."""
    known = {t.lower() for t in taken}
    while name.lower() in known:
        name += "_"
    return name


def by_row(docs: DataFrame, work: Callable[[DataFrame], DataFrame], refers: Iterable[str] = (),
           nulls_first: bool = False) -> DataFrame:
    """``work(docs)``, with every row a document of its own though its ``doc_id`` is null or occurs again.

    Ids are looked at first. Only where one is null or repeated do the rows get ids of their own, in the
    order of the given ones (null last, or first), and the result gets the given ids back, in ``doc_id``
    and the columns that ``refers`` names."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return work(docs)
    row, given = free_name("row_id", docs.columns), free_name("given_id", docs.columns)
    order = F.col("doc_id").asc_nulls_first() if nulls_first else F.col("doc_id").asc_nulls_last()
    # The text's hash spreads very many rows of one id over all tasks.
    rows = stored(docs.orderBy(order, F.xxhash64("text")).withColumn(row, F.monotonically_increasing_id()), "numbered_rows")
    found = work(rows.select(*[F.col(row).alias(c) if c == "doc_id" else F.col(c) for c in docs.columns]))
    names = found.columns
    for column in ("doc_id", *refers):
        ids = rows.select(F.col(row).alias(column), F.col("doc_id").alias(given))
        found = found.join(ids, column, "left").drop(column).withColumnRenamed(given, column)
    return found.select(*names)

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

SMALL_GRAPH = 200_000


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Every link (a, b) with ``least``, the smallest of a and all its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def _only_stars(links: DataFrame) -> bool:
    """Whether every larger end a of the distinct links (a, b) has one link and is the smaller end of none."""
    ends = links.select("a", F.lit(1).alias("larger"), F.lit(0).alias("smaller")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("larger"), F.lit(1).alias("smaller")))
    return (ends.groupBy("a").agg(F.sum("larger").alias("larger"), F.max("smaller").alias("smaller"))
            .where("larger > 0 and larger + smaller > 1").isEmpty())


def _small_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of one task: labels sink to the smallest one over links and over labels."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    ends = pa.Table.from_batches(batches)
    kind = ends.schema.field("a").type
    ids, at = np.unique(np.concatenate([ends.column(c).to_numpy() for c in ("a", "b")]), return_inverse=True)
    a, b = at.reshape(2, -1)
    label = np.arange(len(ids))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for end in (label[a], label[b], a, b):
            np.minimum.at(label, end, least)
        label = label[label]
    yield pa.record_batch([pa.array(ids, kind), pa.array(ids[label], kind)], names=["id", "component"])


def connected_components(links: DataFrame, small_graph: int = SMALL_GRAPH) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node of the links (a, b).

    Up to ``small_graph`` links are handled in one task, which spares many small shuffles. More
    links are contracted in steps that alternate until every node is linked to its component's smallest one only
    (a star, in which every larger end has one link and is nowhere a smaller end): every node passes the
    smallest node of its neighbourhood to its larger neighbours, then to its smaller ones. Links never outnumber
    those of the start, and the number of steps grows with the logarithm of the longest path."""
    links = links.select("a", "b").where("a != b")
    kind = links.schema["a"].dataType.simpleString()
    if links.count() <= small_graph:
        return links.coalesce(1).mapInArrow(_small_components, f"id {kind}, component {kind}")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").distinct())
        small = _least_neighbour(large)
        links = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
    nodes = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return nodes.unionByName(nodes.select(F.col("component").alias("id"), "component").distinct())

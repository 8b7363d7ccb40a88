"""Driver strengths from duels between teammates.

A driver of strength s beats a teammate of strength t with probability s / (s + t). With a
normal prior on ln strength there is one most probable set of strengths, also for drivers
who won or lost every duel. It is found by accelerated gradient steps. The curvature is at least 1
everywhere, so the length of the slope bounds the distance to the solution, and the steps stop
when that is small enough.

Duels are first summed per pair of drivers. Up to a stated number of pairs one task takes all
steps. More pairs stay spread over the cluster, and every step is a join and a sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many pairs take about 200 MB in one task.
SMALL_PAIRS = 1_000_000
# Largest error of any ln strength.
TOLERANCE = 1e-5
STEPS_PER_CHECK = 5
RATED = "driver_id string, duels bigint, won bigint, strength double"


def _momentum(most_duels: int) -> float:
    """How much of the last move to repeat, for slopes that change by 1 to 1 + ``most_duels`` / 2."""
    flat = 1 / math.sqrt(1 + most_duels / 2)
    return (1 - flat) / (1 + flat)


def _rate_in_one_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strengths of all pairs of one task."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    pairs = pd.concat(batches)
    at, drivers = pd.factorize(pd.concat([pairs["driver_a"], pairs["driver_b"]]))
    a, b = at.reshape(2, -1)
    a_won, b_won = pairs["a_ahead"].to_numpy(), pairs["b_ahead"].to_numpy()
    n = len(drivers)
    won = np.bincount(a, a_won, n) + np.bincount(b, b_won, n)
    duels = np.bincount(a, a_won + b_won, n) + np.bincount(b, a_won + b_won, n)
    momentum, level, ahead = _momentum(duels.max()), np.zeros(n), np.zeros(n)
    while True:
        a_expected = (a_won + b_won) / (1 + np.exp(ahead[b] - ahead[a]))
        slope = ahead - won + np.bincount(a, a_expected, n) + np.bincount(b, a_won + b_won - a_expected, n)
        if np.linalg.norm(slope) <= TOLERANCE:
            break
        moved = ahead - slope / (1 + duels / 2)
        level, ahead = moved, moved + momentum * (moved - level)
    yield pd.DataFrame({"driver_id": drivers, "duels": duels.astype(np.int64), "won": won.astype(np.int64),
                        "strength": np.exp(ahead)})


def _rate_in_steps(pairs: DataFrame, folder: str) -> DataFrame:
    """The same steps over tables; each one's result is written, so a lost executor repeats one step at most."""
    spark = pairs.sparkSession
    duels = F.col("a_ahead") + F.col("b_ahead")
    ends = pairs.select(F.col("driver_a").alias("driver_id"), duels.alias("duels"), F.col("a_ahead").alias("won")).unionByName(
        pairs.select(F.col("driver_b").alias("driver_id"), duels.alias("duels"), F.col("b_ahead").alias("won")))
    zero = F.lit(0.0)
    drivers = ends.groupBy("driver_id").agg(F.sum("duels").alias("duels"), F.sum("won").alias("won")).select(
        "*", zero.alias("level"), zero.alias("ahead"), zero.alias("at"), zero.alias("slope"))
    step = 0
    drivers.write.parquet(f"{folder}/step-{step}")
    drivers = spark.read.parquet(f"{folder}/step-{step}")
    momentum = _momentum(drivers.agg(F.max("duels")).first()[0] or 0)
    while True:
        now = [drivers.select(F.col("driver_id").alias(f"driver_{x}"), F.col("ahead").alias(f"{x}_level")) for x in "ab"]
        known = (pairs.join(now[0], "driver_a").join(now[1], "driver_b")
                 .withColumn("a_expected", duels / (1 + F.exp(F.col("b_level") - F.col("a_level")))))
        expected = known.select(F.col("driver_a").alias("driver_id"), F.col("a_expected").alias("wins")).unionByName(
            known.select(F.col("driver_b").alias("driver_id"), (duels - F.col("a_expected")).alias("wins")))
        slope = F.col("ahead") - F.col("won") + F.col("wins")
        moved = F.col("ahead") - F.col("slope") / (1 + F.col("duels") / 2)
        step += 1
        (drivers.drop("slope", "at").join(expected.groupBy("driver_id").agg(F.sum("wins").alias("wins")), "driver_id")
         .withColumn("slope", slope).withColumn("moved", moved)
         .select("driver_id", "duels", "won", F.col("moved").alias("level"),
                 (F.col("moved") + momentum * (F.col("moved") - F.col("level"))).alias("ahead"),
                 F.col("ahead").alias("at"), "slope")
         .write.parquet(f"{folder}/step-{step}"))
        drivers = spark.read.schema(drivers.schema).parquet(f"{folder}/step-{step}")
        if step % STEPS_PER_CHECK == 0:
            length = drivers.agg(F.sum(F.col("slope") * F.col("slope"))).first()[0] or 0.0
            if math.sqrt(length) <= TOLERANCE:
                return drivers.select("driver_id", "duels", "won", F.exp("at").alias("strength"))


def driver_strengths(head_to_head: DataFrame, folder: str, small_pairs: int = SMALL_PAIRS) -> DataFrame:
    """``driver_id``, ``duels``, ``won`` and ``strength`` of every driver with a duel.

    ``head_to_head`` counts in ``a_ahead`` and ``b_ahead`` how often ``driver_a`` and ``driver_b`` finished
    ahead of each other, in any number of rows a pair. Intermediate tables go to ``folder``, which must be
    new and reachable by all executors."""
    pairs = (head_to_head.groupBy("driver_a", "driver_b")
             .agg(F.sum("a_ahead").alias("a_ahead"), F.sum("b_ahead").alias("b_ahead")).where("a_ahead + b_ahead > 0"))
    pairs.write.parquet(f"{folder}/pairs")
    pairs = head_to_head.sparkSession.read.schema(pairs.schema).parquet(f"{folder}/pairs")
    if pairs.count() <= small_pairs:
        return pairs.coalesce(1).mapInPandas(_rate_in_one_task, RATED)
    return _rate_in_steps(pairs, folder)

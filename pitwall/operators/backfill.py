"""Which rounds a history still lacks, as ranges to fetch next.

Gaps come from the loaded rounds alone: between two loaded neighbours everything is
missing. No list of all possible rounds is built, so a payload that claims round two
billion costs one row and not two billion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import int_or_null


def missing_rounds(raw: DataFrame) -> DataFrame:
    """Per season the unbroken ranges of rounds without results, up to the highest round seen.

    A round is loaded when any of its payloads has a result. Payloads without a season, or whose
    round is not a whole number from 1 on, are left out."""
    rounds = (raw.select(F.col("season").try_cast("int").alias("season_year"), int_or_null("races.round").alias("round"),
                         # One leaf of the array is enough to tell whether it has elements.
                         (F.coalesce(F.size("races.results.position"), F.lit(0)) > 0).alias("loaded"))
              .where(F.col("season_year").isNotNull() & (F.col("round") >= 1))
              .groupBy("season_year", "round").agg(F.max("loaded").alias("loaded")))
    season = Window.partitionBy("season_year")
    # The loaded rounds and the season's end: a gap lies before each of them.
    last = rounds.withColumn("last", F.max("round").over(season)).where(F.col("loaded") | (F.col("round") == F.col("last")))
    before = F.lag("round", 1, 0).over(season.orderBy("round"))
    gaps = last.select("season_year", (before + 1).alias("first_round"),
                       (F.col("round") - F.col("loaded").cast("int")).alias("last_round"))
    return gaps.where(F.col("first_round") <= F.col("last_round")).select(
        "season_year", "first_round", "last_round",
        (F.col("last_round").cast("long") - F.col("first_round") + 1).alias("missing_rounds"))


def gap_requests(gaps: DataFrame, last_round: int = 40) -> DataFrame:
    """One fetch request per missing round up to ``last_round``, the most rounds that a season can have.

    Rounds beyond it come from payloads that misstate their round, and the API has no such race."""
    end = F.least("last_round", F.lit(last_round))
    rounds = gaps.where(F.col("first_round") <= last_round).select(
        "season_year", F.explode(F.sequence("first_round", end)).alias("n"))
    return rounds.select((F.col("season_year").cast("long") * (last_round + 1) + F.col("n")).alias("request_id"),
                         F.col("season_year").cast("string").alias("season"), F.col("n").cast("string").alias("round"))

"""Approximate summaries for very large histories, built on mergeable sketches.

Distinct counts use Theta sketches (``theta_sketch_agg``): each task builds a
bounded-size sketch and only sketches are shuffled. A Theta sketch keeps every
hash until it holds ``2**lg_nom_entries`` of them, so small groups are counted
exactly; above that the relative standard error is about
``1 / sqrt(2**lg_nom_entries)`` (0.8% at the default 14). Medians use Spark's
Greenwald-Khanna ``percentile_approx`` whose rank error is ``1/accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.summaries import with_pos

LG_NOM_ENTRIES = 14
# Rank error is at most n / accuracy, well inside a 1% tolerance.
MEDIAN_ACCURACY = 1_000


def approx_distinct(c: Column | str, lg_nom_entries: int = LG_NOM_ENTRIES) -> Column:
    """Estimated number of distinct non-null values; exact below ``2**lg_nom_entries``."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries)).cast("long")


def approx_team_drivers_used(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Team summary's race and driver counts, estimated from sketches."""
    agg = (fact.where(F.col("team_id").isNotNull()).groupBy("team_id")
           .agg(approx_distinct("race_id").alias("approx_races_entered"),
                approx_distinct("driver_id").alias("approx_drivers_used")))
    keys = teams.where(F.col("team_id").isNotNull()).select("team_id")
    return agg.join(keys, "team_id", "left_semi")


def approx_circuit_races_held(fact: DataFrame) -> DataFrame:
    """Estimated distinct races and drivers per circuit over the whole history."""
    return (fact.where(F.col("circuit_id").isNotNull()).groupBy("circuit_id")
            .agg(approx_distinct("race_id").alias("approx_races"),
                 approx_distinct("driver_id").alias("approx_drivers")))


def approx_median_finish_position(fact: DataFrame, drivers: DataFrame, teams: DataFrame,
                                  accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median integer finishing position per (season, driver, team)."""
    agg = (with_pos(fact).where(F.col("driver_id").isNotNull() & F.col("team_id").isNotNull())
           .groupBy("season_year", "driver_id", "team_id")
           .agg(F.percentile_approx("pos", 0.5, accuracy).cast("int").alias("median_position"),
                F.count("pos").alias("positions")))
    d = drivers.where(F.col("driver_id").isNotNull()).select("driver_id")
    t = teams.where(F.col("team_id").isNotNull()).select("team_id")
    return agg.join(d, "driver_id", "left_semi").join(t, "team_id", "left_semi").select(
        "season_year", "driver_id", "team_id", "median_position", "positions")

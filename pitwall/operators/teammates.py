"""Comparisons between drivers of one team: who finished and who started ahead.

Teammates have the same car, so the races they drove together tell drivers apart
better than the standings do. Pairs form only within one race and team. A team
enters few cars, so the races' rows are gathered into one short list per race and
team and paired inside it, which takes one shuffle and no self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import is_decimal_text


def _number(c: str) -> Column:
    """A position as a number of any magnitude; NULL for status codes, empty and missing text."""
    return F.when(is_decimal_text(c), F.col(c).try_cast("decimal(38,0)"))


def teammate_duels(fact: DataFrame) -> DataFrame:
    """One row per race and pair of teammates, the smaller driver id first.

    ``ahead`` and ``started_ahead`` are 'a' or 'b' for the driver with the smaller final or grid
    position, and NULL when the positions are equal or one of them is not a number."""
    entry = F.struct(
        "driver_id", _number("driver_race_final_position").alias("finish"),
        _number("driver_race_grid_position").alias("grid"),
        F.coalesce(F.col("driver_race_points").cast("double"), F.lit(0.0)).alias("points"))
    known = [F.col(c).isNotNull() for c in ("season_year", "race_id", "driver_id", "team_id")]
    crews = (fact.where(known[0] & known[1] & known[2] & known[3])
             .groupBy("season_year", "race_id", "team_id")
             .agg(F.sort_array(F.collect_list(entry)).alias("crew"))
             .where(F.size("crew") > 1))
    firsts = crews.select("season_year", "race_id", "team_id", "crew", F.posexplode("crew").alias("place", "a"))
    rest = F.slice("crew", F.col("place") + 2, F.size("crew"))
    pairs = firsts.select("season_year", "race_id", "team_id", "a", F.explode(rest).alias("b"))

    def ahead(measure: str) -> Column:
        a, b = F.col(f"a.{measure}"), F.col(f"b.{measure}")
        return F.when(a < b, "a").when(b < a, "b")

    return pairs.select(
        "season_year", "race_id", "team_id", F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b"),
        ahead("finish").alias("ahead"), ahead("grid").alias("started_ahead"),
        F.col("a.points").alias("a_points"), F.col("b.points").alias("b_points"))


def teammate_head_to_head(fact: DataFrame) -> DataFrame:
    """Per season, team and pair of teammates: races together, who finished and who started ahead, points."""
    return teammate_duels(fact).groupBy("season_year", "team_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("ahead") == "a").alias("a_ahead"),
        F.count_if(F.col("ahead") == "b").alias("b_ahead"),
        F.count_if(F.col("started_ahead") == "a").alias("a_started_ahead"),
        F.count_if(F.col("started_ahead") == "b").alias("b_started_ahead"),
        F.sum("a_points").alias("a_points"),
        F.sum("b_points").alias("b_points"))

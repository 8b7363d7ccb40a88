"""How the race lap record of each circuit fell over the years.

Laps are reduced to the fastest one per circuit and date before any ordering, so the
window over a circuit holds one row per race day whatever the number of results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Minutes, seconds below 60 and milliseconds, as in 1:31.447.
LAP_TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])\.([0-9]{3})\z"


def lap_milliseconds(c: str) -> Column:
    """A lap time in milliseconds; NULL for any other text."""
    minutes, seconds, rest = (F.regexp_extract(c, LAP_TIME_PATTERN, i).try_cast("int") for i in (1, 2, 3))
    return F.when(F.col(c).rlike(LAP_TIME_PATTERN), minutes * 60_000 + seconds * 1000 + rest)


def lap_record_progression(fact: DataFrame) -> DataFrame:
    """Every lap that beat all earlier ones at its circuit, and when it was beaten itself.

    A circuit's first date with a lap time always has a row. Of equal laps on one date the smallest race
    id counts, then the smallest driver id."""
    laps = fact.select("circuit_id", "race_date", lap_milliseconds("driver_race_fast_lap").alias("lap_ms"),
                       "race_id", "driver_id", "team_id")
    order = F.struct("lap_ms", F.col("race_id").isNull().alias("no_race"), "race_id",
                     F.col("driver_id").isNull().alias("no_driver"), "driver_id", "team_id")
    best = (laps.where(F.col("circuit_id").isNotNull() & F.col("race_date").isNotNull() & F.col("lap_ms").isNotNull())
            .groupBy("circuit_id", "race_date").agg(F.min(order).alias("lap")))
    dates = Window.partitionBy("circuit_id").orderBy("race_date")
    earlier = F.min("lap.lap_ms").over(dates.rowsBetween(Window.unboundedPreceding, -1))
    records = best.withColumn("before", earlier).where(F.col("before").isNull() | (F.col("lap.lap_ms") < F.col("before")))
    return records.select(
        "circuit_id", "race_date", "lap.lap_ms", "lap.race_id", "lap.driver_id", "lap.team_id",
        (F.col("before") - F.col("lap.lap_ms")).alias("improvement_ms"),
        F.lead("race_date").over(dates).alias("beaten_on"))

"""What newly landed files change in the current results.

Only drivers' results that the new files name can change, so the new files are reduced
to one result per race and driver first, and the history is looked up for these keys
alone. New rows always count as loaded later than the history, hence the newest of them
is the state after the run without looking at older loads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.curated import fact_results
from pitwall.operators.latest import latest_by_key

KEYS = ["race_id", "driver_id"]


def changed_results(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Results that ``landed`` adds to or corrects in ``history``.

    Both hold one row per result element as ``flatten.race_results`` gives them. A result is added
    when the history has none of its race and driver, and corrected when its final position or points
    differ. Results without a race or driver id are left out."""
    after = latest_by_key(landed.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()), KEYS,
                          ["file_modification_time", "file_path", "result_index"])
    known = fact_results(history.join(after.select(*KEYS), KEYS, "left_semi"))
    before = known.select(*KEYS, F.lit(True).alias("known"), F.col("driver_race_final_position").alias("old_position"),
                          F.col("driver_race_points").alias("old_points"))
    both = after.select(*KEYS, "season_year", "race_date", "team_id",
                        F.col("driver_race_final_position").alias("new_position"),
                        F.col("driver_race_points").alias("new_points")).join(before, KEYS, "left")
    same = (F.col("old_position").eqNullSafe(F.col("new_position"))
            & F.col("old_points").eqNullSafe(F.col("new_points")))
    change = F.when(F.col("known").isNull(), "added").when(~same, "corrected")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *KEYS, "change", "season_year", "race_date", "team_id", "old_position", "new_position", "old_points", "new_points")

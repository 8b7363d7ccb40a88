"""Sketch-based estimates: exact for small groups, within 5% for a large one."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators.approx import approx_distinct


def test_theta_exact_small_and_close_large(spark):
    small = spark.range(0, 3000).select((F.col("id") % 30).alias("g"), F.col("id").cast("string").alias("v"))
    big = spark.range(0, 200_000).select(F.lit(999).alias("g"), (F.col("id") % 150_000).cast("string").alias("v"))
    got = {r.g: r.n for r in small.unionByName(big).groupBy("g").agg(approx_distinct("v").alias("n")).collect()}
    assert all(got[g] == 100 for g in range(30))
    assert abs(got[999] - 150_000) / 150_000 < 0.05


def test_median_rank_within_tolerance(spark):
    from pitwall.operators.approx import approx_median_finish_position

    rows = [(2024, "d", "t", str(p)) for p in [1, 2, 2, 3, 9, 10, 11]] + [(2024, "d", "t", "NC")]
    fact = spark.createDataFrame(rows, "season_year int, driver_id string, team_id string, "
                                       "driver_race_final_position string")
    dims = spark.createDataFrame([("d", "t")], "driver_id string, team_id string")
    got = approx_median_finish_position(fact, dims.select("driver_id"), dims.select("team_id")).first()
    assert got.positions == 7 and got.median_position in (2, 3, 9)

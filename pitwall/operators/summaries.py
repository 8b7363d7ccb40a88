"""Gold layer: driver, team, circuit and season summaries over the current results.

Aggregations run on the fact first and join the (one-row-per-key) dimensions
afterwards, so the joins see one row per group instead of one per result. The
fact has one row per (race, driver), so within a group that fixes the driver,
``count(race_id)`` already counts distinct races and needs no distinct
aggregation. Positions are compared as integers (``pos``); status codes count as
races entered but in no position measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import int_or_null, is_decimal_text
from pitwall.operators.latest import top_k


def with_pos(fact: DataFrame) -> DataFrame:
    """Adds ``pos``: the final position as an int when it is a decimal integer string."""
    return fact.withColumn("pos", int_or_null("driver_race_final_position"))


def _measures(distinct_races: bool) -> list[Column]:
    races = F.count_distinct("race_id") if distinct_races else F.count("race_id")
    return [
        races.alias("races_entered"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count_if(F.col("pos") <= 3).alias("podiums"),
        F.sum(F.col("driver_race_points").cast("double")).alias("total_points"),
    ]


def _names(dim: DataFrame, key: str, name_as: str) -> DataFrame:
    return dim.where(F.col(key).isNotNull()).select(key, F.col("name").alias(name_as))


def _stamp(refreshed_at: Column | None) -> Column:
    return (refreshed_at if refreshed_at is not None else F.current_timestamp()).alias("refreshed_at")


def driver_measures(fact: DataFrame, compat: bool = False) -> DataFrame:
    """Results of each (season, driver, team) in numbers, still without names."""
    best = (F.min("driver_race_final_position") if compat else F.min("pos").cast("int"))
    return (with_pos(fact)
            .where(F.col("driver_id").isNotNull() & F.col("team_id").isNotNull())
            .groupBy("season_year", "driver_id", "team_id")
            .agg(*_measures(distinct_races=False),
                 F.avg("pos").alias("avg_finish_position"),
                 best.alias("best_finish_position")))


def named_driver_summary(measures: DataFrame, drivers: DataFrame, teams: DataFrame,
                         refreshed_at: Column | None = None) -> DataFrame:
    """Driver measures with the current names of driver and team."""
    out = (measures.join(_names(drivers, "driver_id", "driver_name"), "driver_id", "inner")
           .join(_names(teams, "team_id", "team_name"), "team_id", "inner"))
    return out.select(
        "season_year", "driver_id", "driver_name", "team_id", "team_name", "races_entered", "wins",
        "podiums", "total_points", "avg_finish_position", "best_finish_position", _stamp(refreshed_at))


def driver_summary(fact: DataFrame, drivers: DataFrame, teams: DataFrame, refreshed_at: Column | None = None,
                   compat: bool = False) -> DataFrame:
    """Per (season, driver, team): races, wins, podiums, points, average and best position.

    With ``compat`` the best position is the text minimum of the position strings, as
    stored outputs computed it, for comparison with them (so finishes 2 and 10 give '10')."""
    return named_driver_summary(driver_measures(fact, compat), drivers, teams, refreshed_at)


def team_measures(fact: DataFrame) -> DataFrame:
    """Results of each team in numbers, still without its name."""
    return (with_pos(fact).where(F.col("team_id").isNotNull())
            .groupBy("team_id")
            .agg(*_measures(distinct_races=True), F.count_distinct("driver_id").alias("drivers_used")))


def named_team_summary(measures: DataFrame, teams: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Team measures with the team's current name."""
    return measures.join(_names(teams, "team_id", "team_name"), "team_id", "inner").select(
        "team_id", "team_name", "races_entered", "wins", "podiums", "total_points", "drivers_used", _stamp(refreshed_at))


def team_summary(fact: DataFrame, teams: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per team over all seasons: races, wins, podiums, points and distinct drivers used.

    A result with no driver id still counts for its team; two cars on one podium count twice."""
    return named_team_summary(team_measures(fact), teams, refreshed_at)


def team_season_summary(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """The team summary split by season."""
    agg = (with_pos(fact).where(F.col("team_id").isNotNull())
           .groupBy("season_year", "team_id")
           .agg(*_measures(distinct_races=True), F.count_distinct("driver_id").alias("drivers_used")))
    out = agg.join(_names(teams, "team_id", "team_name"), "team_id", "inner")
    return out.select("season_year", "team_id", "team_name", "races_entered", "wins", "podiums",
                      "total_points", "drivers_used")


def driver_career_summary(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver over all seasons and teams."""
    agg = (with_pos(fact).where(F.col("driver_id").isNotNull())
           .groupBy("driver_id")
           .agg(F.count_distinct("season_year").alias("seasons"),
                *_measures(distinct_races=False),
                F.count_distinct("team_id").alias("teams"),
                F.min("pos").cast("int").alias("best_finish_position")))
    out = agg.join(_names(drivers, "driver_id", "driver_name"), "driver_id", "inner")
    return out.select("driver_id", "driver_name", "seasons", "races_entered", "wins", "podiums",
                      "total_points", "teams", "best_finish_position")


def circuit_measures(fact: DataFrame) -> DataFrame:
    """Races held at each circuit, still without the circuit's attributes."""
    return (fact.where(F.col("circuit_id").isNotNull())
            .groupBy("circuit_id")
            .agg(F.count_distinct("race_id").alias("total_races_held"),
                 F.min("race_date").alias("first_race_date"),
                 F.max("race_date").alias("last_race_date")))


def described_circuit_summary(measures: DataFrame, circuits: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Circuit measures with the circuit's current attributes."""
    dims = circuits.where(F.col("circuit_id").isNotNull())
    return dims.join(measures, "circuit_id", "inner").select(
        "circuit_id", F.col("name").alias("circuit_name"), "city", "country", "track_type",
        "total_races_held", "first_race_date", "last_race_date",
        F.col("lap_record").alias("lap_record_time"), "fastest_lap_driver_id", _stamp(refreshed_at))


def circuit_summary(fact: DataFrame, circuits: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per circuit with results: track type, races held, first and last race date, lap record."""
    return described_circuit_summary(circuit_measures(fact), circuits, refreshed_at)


def leaderboard(summary: DataFrame, by: str, k: int, columns: list[str]) -> DataFrame:
    """Top ``k`` driver seasons by ``by`` (descending, NULLs last), ties by the group key."""
    order = [F.col(by).desc_nulls_last(), F.col("season_year").asc_nulls_last(),
             F.col("driver_id").asc_nulls_last(), F.col("team_id").asc_nulls_last()]
    return top_k(summary, order, k).select("rank", *columns)


def race_winners(fact: DataFrame) -> DataFrame:
    """Every current fact row whose final position is the integer 1."""
    won = fact.where(F.col("race_id").isNotNull() & (int_or_null("driver_race_final_position") == 1))
    return won.select("race_id", "driver_id", "season_year", "race_date", "circuit_id", "team_id",
                      F.col("driver_race_points").cast("double").alias("points"))


def season_standings(fact: DataFrame) -> DataFrame:
    """Drivers' championship per season with competition ranking on (points, wins)."""
    per_driver = (with_pos(fact)
                  .where(F.col("season_year").isNotNull() & F.col("driver_id").isNotNull())
                  .groupBy("season_year", "driver_id")
                  .agg(F.sum(F.coalesce(F.col("driver_race_points").cast("double"), F.lit(0.0)))
                       .alias("total_points"),
                       F.count_if(F.col("pos") == 1).alias("wins")))
    # One window partition per season: its size is the number of drivers in a season.
    w = Window.partitionBy("season_year").orderBy(F.col("total_points").desc(), F.col("wins").desc())
    return per_driver.withColumn("standing", F.rank().over(w).cast("int"))


def season_calendar(fact: DataFrame) -> DataFrame:
    """Per season: races, rounds, circuits, first and last race date."""
    return fact.groupBy("season_year").agg(
        F.count_distinct("race_id").alias("races"),
        F.count_distinct("race_round").alias("rounds"),
        F.count_distinct("circuit_id").alias("circuits"),
        F.min("race_date").alias("first_race_date"),
        F.max("race_date").alias("last_race_date"),
    )


def points_reconciliation(team_sum: DataFrame, driver_sum: DataFrame) -> DataFrame:
    """Team total points against the sum of its drivers' season points."""
    drivers = driver_sum.groupBy("team_id").agg(F.sum("total_points").alias("driver_points"))
    out = team_sum.select("team_id", F.col("total_points").alias("team_points")).join(drivers, "team_id", "left")
    diff = F.coalesce("team_points", F.lit(0.0)) - F.coalesce("driver_points", F.lit(0.0))
    larger = F.greatest(F.abs(F.coalesce("team_points", F.lit(0.0))), F.abs(F.coalesce("driver_points", F.lit(0.0))))
    return out.select(
        "team_id", "team_points", "driver_points", diff.alias("difference"),
        (F.abs(diff) <= F.lit(1e-6) * larger).alias("matches"),
    )


def mid_season_team_moves(fact: DataFrame) -> DataFrame:
    """Drivers with two or more teams in a season, teams ordered by first race date there.

    Pre-aggregates to one row per (season, driver, team) so the per-driver list holds
    at most the driver's teams, never their results."""
    firsts = (fact.where(F.col("season_year").isNotNull() & F.col("driver_id").isNotNull()
                         & F.col("team_id").isNotNull())
              .groupBy("season_year", "driver_id", "team_id")
              .agg(F.min("race_date").alias("first_date")))
    per_driver = firsts.groupBy("season_year", "driver_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("first_date").isNull().alias("no_date"), "first_date", "team_id"))).alias("t"))
    return per_driver.select(
        "season_year", "driver_id",
        F.size("t").cast("long").alias("team_count"),
        F.transform("t", lambda x: x.getField("team_id")).alias("teams"),
    ).where(F.col("team_count") >= 2)


def non_numeric_positions(fact: DataFrame) -> DataFrame:
    """Position texts that are not integers (status codes, empty), with result and race counts."""
    pos = F.col("driver_race_final_position")
    odd = fact.where(pos.isNotNull() & ~is_decimal_text(pos))
    return odd.groupBy(pos.alias("position_text")).agg(
        F.count(F.lit(1)).alias("results"), F.count_distinct("race_id").alias("races"))


def fastest_lap_holders(circuits: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Lap-record holders resolved against the current driver and team dimensions."""
    d = drivers.where(F.col("driver_id").isNotNull()).select(
        F.col("driver_id").alias("fastest_lap_driver_id"), F.col("name").alias("driver_name"),
        F.col("surname").alias("driver_surname"))
    t = teams.where(F.col("team_id").isNotNull()).select(
        F.col("team_id").alias("fastest_lap_team_id"), F.col("name").alias("team_name"))
    c = circuits.where(F.col("circuit_id").isNotNull())
    out = c.join(d, "fastest_lap_driver_id", "left").join(t, "fastest_lap_team_id", "left")
    return out.select("circuit_id", "lap_record", "fastest_lap_year", "fastest_lap_driver_id", "driver_name",
                      "driver_surname", "fastest_lap_team_id", "team_name")


def circuits_without_track_type(circuits: DataFrame, track_types: DataFrame) -> DataFrame:
    """Current circuits with no track type, and whether the lookup knows the circuit at all."""
    known = track_types.where(F.col("circuit_id").isNotNull()).select(
        "circuit_id", F.lit(True).alias("known"))
    missing = circuits.where(F.col("circuit_id").isNotNull() & F.col("track_type").isNull())
    return missing.join(known, "circuit_id", "left").select(
        "circuit_id", "name", F.coalesce("known", F.lit(False)).alias("in_lookup"))


def constructor_standings(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Constructors' championship per season: team points (NULL as 0), wins and standing.

    Standing is competition ranking on (points, wins), as for drivers; the window holds
    one row per team of a season."""
    per_team = (with_pos(fact)
                .where(F.col("season_year").isNotNull() & F.col("team_id").isNotNull())
                .groupBy("season_year", "team_id")
                .agg(F.sum(F.coalesce(F.col("driver_race_points").cast("double"), F.lit(0.0))).alias("total_points"),
                     F.count_if(F.col("pos") == 1).alias("wins")))
    named = per_team.join(_names(teams, "team_id", "team_name"), "team_id", "inner")
    w = Window.partitionBy("season_year").orderBy(F.col("total_points").desc(), F.col("wins").desc())
    return named.select("season_year", "team_id", "team_name", "total_points", "wins",
                        F.rank().over(w).cast("int").alias("standing"))


def driver_points_progression(fact: DataFrame) -> DataFrame:
    """Each driver's points race by race through a season, with the running total.

    The running window is per (season, driver), so it holds one season's races of one
    driver."""
    rows = fact.where(F.col("season_year").isNotNull() & F.col("driver_id").isNotNull()
                      & F.col("race_id").isNotNull() & F.col("race_date").isNotNull())
    w = (Window.partitionBy("season_year", "driver_id").orderBy("race_date", "race_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pts = F.coalesce(F.col("driver_race_points").cast("double"), F.lit(0.0))
    return rows.select(
        "season_year", "driver_id", "race_id", "race_date", pts.alias("points"),
        F.sum(pts).over(w).alias("cumulative_points"),
        F.count(F.lit(1)).over(w).cast("int").alias("races_so_far"))

"""Bronze preparation: lift, unnest and type the nested race payloads.

Each function maps raw payload rows to one typed row per payload (header,
circuit) or per element of ``races.results`` (results, drivers, teams). They
are narrow transformations (project + generate) with no shuffle, and work
unchanged on batch and streaming DataFrames. Lineage columns
(``load_date_time``, ``file_path``, ``file_modification_time``) are carried so
later layers can order loads totally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import birthday_format, int_or_null, is_decimal_text, is_int_text, parse_birthday, strict_date

LINEAGE = ("load_date_time", "file_path", "file_modification_time")


def _lineage() -> list[Column]:
    return [F.col(c) for c in LINEAGE]


def _race_date() -> Column:
    return strict_date(F.col("races.date")).alias("race_date")


def _first_circuit() -> Column:
    # get() is NULL-safe for a NULL or empty array; later elements are ignored.
    return F.get(F.col("races.circuit"), 0)


def element_count(array_leaf: str) -> Column:
    """Number of elements of a nested array, NULL when the array is NULL.

    Pass one leaf of the array (``races.results.position``): the count is the same as the
    array's, and Parquet then reads that single leaf instead of every element field."""
    leaf = F.col(array_leaf)
    return F.when(leaf.isNotNull(), F.size(leaf)).cast("int")


def race_header(raw: DataFrame) -> DataFrame:
    """One row per payload row with typed round and date and the result count."""
    return raw.select(
        F.col("url"),
        F.col("season").try_cast("int").alias("season_year"),
        F.col("races.raceId").alias("race_id"),
        F.col("races.raceName").alias("race_name"),
        int_or_null("races.round").alias("race_round"),
        _race_date(),
        F.col("races.time").alias("race_time"),
        element_count("races.results.position").alias("result_count"),
        *_lineage(),
    )


def unnest(df: DataFrame, array_col: str, alias: str, index: str | None = None) -> DataFrame:
    """One row per element of ``array_col`` with the parent's columns; a NULL or empty
    array gives no row. ``index`` names an optional 0-based element position column."""
    parent = [F.col(c) for c in df.columns]
    if index:
        return df.select(*parent, F.posexplode(F.col(array_col)).alias(index, alias))
    return df.select(*parent, F.explode(F.col(array_col)).alias(alias))


def _unnest_results(raw: DataFrame, fields: dict[str, str], *extra: Column | str) -> DataFrame:
    """posexplode of races.results: a NULL or empty array yields no row.

    Only the named element fields are taken, each as a parallel array
    (``races.results.driver.driverId`` and so on) zipped back together. Unlike exploding
    the element struct, this lets Parquet read just those nested leaves. The parent's columns
    are computed before the explode, once per payload and not once per element."""
    arrays = [F.col(f"races.results.{path}").alias(alias) for alias, path in fields.items()]
    rows = raw.select(*extra, *_lineage(), *arrays)
    return rows.select(*rows.columns[:-len(arrays)], F.posexplode(F.arrays_zip(*fields)).alias("result_index", "r"))


def race_results(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One typed row per result element with race header and first circuit id.

    ``carry`` names further columns of ``raw`` to keep after the usual ones, here and below."""
    rows = _unnest_results(
        raw,
        {"driver_id": "driver.driverId", "team_id": "team.teamId", "grid": "grid", "position": "position",
         "points": "points", "fast_lap": "fastLap", "gap": "time"},
        F.col("season").try_cast("int").alias("season_year"),
        F.col("races.raceId").alias("race_id"),
        _first_circuit().getField("circuitId").alias("circuit_id"),
        F.col("races.raceName").alias("race_name"),
        int_or_null("races.round").alias("race_round"),
        _race_date(),
        F.col("races.time").alias("race_time"),
        *carry,
    )
    return rows.select(
        "season_year", "race_id",
        F.col("r.driver_id").alias("driver_id"),
        F.col("r.team_id").alias("team_id"),
        "circuit_id", "race_name", "race_round", "race_date", "race_time",
        F.col("r.grid").alias("driver_race_grid_position"),
        F.col("r.position").alias("driver_race_final_position"),
        F.col("r.points").cast("float").alias("driver_race_points"),
        F.col("r.fast_lap").alias("driver_race_fast_lap"),
        F.col("r.gap").alias("driver_race_gap_with_win_time"),
        F.col("result_index").cast("int").alias("result_index"),
        *LINEAGE, *carry,
    )


def result_ids(raw: DataFrame) -> DataFrame:
    """The race, driver, team and circuit id of each result element, read without its other fields."""
    rows = _unnest_results(raw, {"driver_id": "driver.driverId", "team_id": "team.teamId"},
                           F.col("races.raceId").alias("race_id"), _first_circuit().getField("circuitId").alias("circuit_id"))
    return rows.select("race_id", "r.driver_id", "r.team_id", "circuit_id")


def race_drivers(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One driver row per result element (not deduplicated), birthday parsed from either layout."""
    fields = {"driver_id": "driver.driverId", "name": "driver.name", "surname": "driver.surname",
              "shortname": "driver.shortName", "nationality": "driver.nationality", "birthday": "driver.birthday",
              "number": "driver.number"}
    rows = _unnest_results(raw, fields, _race_date(), *carry)
    return rows.select(
        F.col("r.driver_id").alias("driver_id"),
        F.col("r.name").alias("name"),
        F.col("r.surname").alias("surname"),
        F.col("r.shortname").alias("shortname"),
        F.col("r.nationality").alias("nationality"),
        parse_birthday(F.col("r.birthday")).alias("birthday"),
        F.col("r.number").try_cast("int").alias("number"),
        "race_date",
        F.col("result_index").cast("int").alias("result_index"),
        *LINEAGE, *carry,
    )


def race_teams(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One team row per result element (not deduplicated), with the feed's names normalised."""
    fields = {"team_id": "team.teamId", "name": "team.teamName", "nationality": "team.nationality",
              "first": "team.firstAppareance", "cc": "team.constructorsChampionships",
              "dc": "team.driversChampionships"}
    rows = _unnest_results(raw, fields, _race_date(), *carry)
    return rows.select(
        F.col("r.team_id").alias("team_id"),
        F.col("r.name").alias("name"),
        F.col("r.nationality").alias("nationality"),
        F.col("r.first").try_cast("int").alias("first_appearance"),
        F.col("r.cc").try_cast("int").alias("constructors_championships"),
        F.col("r.dc").try_cast("int").alias("drivers_championships"),
        "race_date",
        F.col("result_index").cast("int").alias("result_index"),
        *LINEAGE, *carry,
    )


def race_circuits(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One circuit row per payload row from the first circuit element, also without results."""
    c = _first_circuit()
    return raw.select(
        c.getField("circuitId").alias("circuit_id"),
        c.getField("circuitName").alias("name"),
        c.getField("city").alias("city"),
        c.getField("country").alias("country"),
        c.getField("circuitLength").alias("length"),
        c.getField("corners").try_cast("int").alias("corners"),
        c.getField("firstParticipationYear").try_cast("int").alias("first_participation_year"),
        c.getField("lapRecord").alias("lap_record"),
        c.getField("fastestLapDriverId").alias("fastest_lap_driver_id"),
        c.getField("fastestLapTeamId").alias("fastest_lap_team_id"),
        c.getField("fastestLapYear").try_cast("int").alias("fastest_lap_year"),
        _race_date(),
        *_lineage(), *carry,
    )


def birthday_texts(raw: DataFrame) -> DataFrame:
    """Every distinct birthday text with the date it denotes, the layout that matched and its count.

    Texts are counted first (map-side partial aggregation) and parsed once per distinct text."""
    texts = raw.select(F.explode(F.col("races.results.driver.birthday")).alias("birthday_text"))
    counted = (texts.where(F.col("birthday_text").isNotNull())
               .groupBy("birthday_text").agg(F.count(F.lit(1)).alias("occurrences")))
    return counted.select(
        "birthday_text",
        parse_birthday("birthday_text").alias("birthday"),
        birthday_format("birthday_text").alias("fmt"),
        "occurrences",
    )


def unparsed_birthdays(raw: DataFrame) -> DataFrame:
    """(driver, birthday text) pairs whose text is not a date under the accepted layouts."""
    pairs = F.arrays_zip(F.col("races.results.driver.driverId").alias("driver_id"),
                         F.col("races.results.driver.birthday").alias("birthday_text"))
    drivers = raw.select(F.explode(pairs).alias("d")).select("d.driver_id", "d.birthday_text")
    bad = drivers.where(F.col("birthday_text").isNotNull() & parse_birthday("birthday_text").isNull())
    return bad.groupBy("driver_id", "birthday_text").agg(F.count(F.lit(1)).alias("occurrences"))


_INT_MAX = 2_147_483_647
_INT_MIN = -2_147_483_648


def _long_out_of_int(c: Column) -> Column:
    return c.isNotNull() & ((c > F.lit(_INT_MAX)) | (c < F.lit(_INT_MIN)))


def _failure(index: Column, field: str, value: Column, failed: Column) -> Column:
    return F.struct(index.cast("int").alias("result_index"), F.lit(field).alias("field"),
                    value.cast("string").alias("value"), failed.alias("failed"))


def cast_failures(raw: DataFrame) -> DataFrame:
    """Every payload value a strict typed load would reject, with where it sits.

    Candidate values of each row are gathered into one array with higher-order
    functions and filtered, so the table is scanned once and only failures are
    shuffled for counting."""
    no_index = F.lit(None).cast("int")
    rnd, date = F.col("races.round"), F.col("races.date")

    def beyond_int(index: Column, field: str, value: Column) -> Column:
        return _failure(index, field, value, _long_out_of_int(value))

    race_level = F.array(
        _failure(no_index, "round", rnd, rnd.isNotNull() & ~is_int_text(rnd)),
        _failure(no_index, "date", date, date.isNotNull() & strict_date(date).isNull()),
        beyond_int(no_index, "season", F.col("season")),
        *[beyond_int(no_index, f, _first_circuit().getField(f))
          for f in ("corners", "firstParticipationYear", "fastestLapYear")],
    )
    numbers = {"number": "driver", "constructorsChampionships": "team", "driversChampionships": "team",
               "firstAppareance": "team"}

    def per_result(r: Column, i: Column) -> Column:
        pos = r.getField("position")
        return F.array(
            _failure(i, "position", pos, pos.isNotNull() & ~is_decimal_text(pos)),
            *[beyond_int(i, f, r.getField(f)) for f in numbers],
        )

    # Parallel arrays of just the checked fields keep the Parquet read narrow.
    results = F.arrays_zip(F.col("races.results.position").alias("position"),
                           *[F.col(f"races.results.{part}.{f}").alias(f) for f, part in numbers.items()])
    result_level = F.flatten(F.transform(F.coalesce(results, F.array()), per_result))
    candidates = F.filter(F.concat(race_level, result_level), lambda x: x.getField("failed"))
    rows = raw.select("file_path", "load_date_time", F.explode(candidates).alias("f"))
    return (rows.groupBy("file_path", "load_date_time", F.col("f.result_index").alias("result_index"),
                         F.col("f.field").alias("field"), F.col("f.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))

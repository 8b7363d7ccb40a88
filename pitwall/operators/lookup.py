"""Circuit track-type lookup: CSV file records to rows, resolution and data-quality checks.

Lookup files arrive as records ``(file_path, modification_time, content)``, the
shape a whole-text file read with ``_metadata`` gives. Splitting lines,
quote-aware field splitting and header binding are column expressions, so many
files are checked in parallel and one Spark job covers every load together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import is_blank
from pitwall.operators.latest import latest_by_key

KEY_COLUMN = "circuit_Id"
TYPE_COLUMN = "track_type"
EXPECTED_HEADER = f"{KEY_COLUMN},{TYPE_COLUMN}"
# The track types the lookup may contain.
ALLOWED_TRACK_TYPES = ("street", "permanent", "hybrid")

# Split on commas that are outside double-quoted sections.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(f: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
    return F.when(f.rlike(r'^".*"$'), inner).otherwise(f)


def csv_fields(line: Column) -> Column:
    """A CSV line as an array of fields, honouring double-quote quoting."""
    return F.transform(F.split(line, _FIELD_SPLIT, -1), _unquote)


def lookup_lines(files: DataFrame) -> DataFrame:
    """One row per non-blank data line of each file, fields bound by header name.

    Lines are split on LF with a trailing CR removed; line 1 is the header.
    Columns: file_path, modification_time, header, line_number, line, circuit_id,
    track_type, has_columns (header names both expected columns).
    """
    lines = F.transform(F.split(F.col("content"), "\n", -1), lambda s: F.regexp_replace(s, "\r$", ""))
    with_header = files.select(
        "file_path", "modification_time",
        F.get(lines, 0).alias("header"),
        lines.alias("lines"),
    ).withColumn("header_fields", csv_fields(F.col("header")))
    key_at = F.array_position(F.col("header_fields"), KEY_COLUMN)
    type_at = F.array_position(F.col("header_fields"), TYPE_COLUMN)
    exploded = with_header.select(
        "file_path", "modification_time", "header",
        (key_at > 0) & (type_at > 0),
        key_at.alias("key_at"), type_at.alias("type_at"),
        F.posexplode(F.col("lines")).alias("pos", "line"),
    ).toDF("file_path", "modification_time", "header", "has_columns", "key_at", "type_at", "pos", "line")
    data = exploded.where((F.col("pos") > 0) & ~is_blank("line"))
    fields = csv_fields(F.col("line"))
    return data.select(
        "file_path", "modification_time", "header", "has_columns",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        "line",
        F.when(F.col("key_at") > 0, F.get(fields, F.col("key_at") - 1)).alias("circuit_id"),
        F.when(F.col("type_at") > 0, F.get(fields, F.col("type_at") - 1)).alias("track_type"),
    )


def track_type_rows(files: DataFrame) -> DataFrame:
    """Rows of accepted lookup files: header exactly ``circuit_Id,track_type``.

    Fields are taken by position and kept as written; an empty field is NULL.
    ``load_date_time`` is the file's modification time so later files win later.
    """
    lines = lookup_lines(files).where(F.col("header") == EXPECTED_HEADER)
    fields = csv_fields(F.col("line"))

    def empty_to_null(c: Column) -> Column:
        return F.when(c != "", c)

    return lines.select(
        empty_to_null(F.get(fields, 0)).alias("circuit_id"),
        empty_to_null(F.get(fields, 1)).alias("track_type"),
        F.col("modification_time").alias("load_date_time"),
        "file_path",
        "line_number",
    )


def rejected_lookup_files(files: DataFrame) -> DataFrame:
    """Files a strict ingest refuses because the header is not exactly the expected one."""
    header = F.regexp_replace(F.get(F.split(F.col("content"), "\n", 2), 0), "\r$", "")
    return files.select("file_path", "modification_time", header.alias("header")).where(
        F.col("header").isNull() | (F.col("header") != EXPECTED_HEADER))


def latest_track_type(rows: DataFrame) -> DataFrame:
    """One current track type per circuit id: newest load, then greatest file, then later line."""
    latest = latest_by_key(rows, ["circuit_id"], ["load_date_time", "file_path", "line_number"])
    return latest.select("circuit_id", "track_type", "load_date_time", "file_path")


def track_type_changes(rows: DataFrame) -> DataFrame:
    """Consecutive lookup rows of a circuit whose track type differs (NULL equals NULL only)."""
    from pyspark.sql import Window

    w = Window.partitionBy("circuit_id").orderBy("load_date_time", "file_path", "line_number")
    seq = rows.where(F.col("circuit_id").isNotNull()).select(
        "circuit_id", "load_date_time", "file_path", "track_type",
        F.lag("track_type").over(w).alias("old_type"),
        F.row_number().over(w).alias("seq"),
    )
    changed = seq.where((F.col("seq") > 1) & ~F.col("old_type").eqNullSafe(F.col("track_type")))
    return changed.select(
        "circuit_id", F.col("load_date_time").alias("changed_at"), "file_path", "old_type",
        F.col("track_type").alias("new_type"))


# --- data-quality checks over all lookup loads together -------------------------------------


def check_shape(files: DataFrame) -> DataFrame:
    """Files whose header is not exactly the expected columns ('columns') or with no data row ('empty')."""
    lines = F.split(F.col("content"), "\n", -1)
    per_file = files.select(
        "file_path",
        F.regexp_replace(F.get(lines, 0), "\r$", "").alias("header"),
        F.size(F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))),
                        lambda s: ~is_blank(F.regexp_replace(s, "\r$", "")))).cast("long").alias("data_rows"),
    )
    problems = F.filter(
        F.array(
            F.when(F.split(F.col("header"), ",", -1) != F.array(F.lit(KEY_COLUMN), F.lit(TYPE_COLUMN)),
                   F.lit("columns")),
            F.when(F.col("data_rows") == 0, F.lit("empty")),
        ),
        lambda p: p.isNotNull(),
    )
    return per_file.select("file_path", F.explode(problems).alias("problem"), "header", "data_rows")


def check_unique(lines: DataFrame) -> DataFrame:
    """Circuit ids on more than one data line of the kept files, within or across files."""
    kept = lines.where(F.col("has_columns") & F.col("circuit_id").isNotNull())
    return (kept.groupBy("circuit_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("file_path").alias("files"))
            .where(F.col("occurrences") > 1))


def check_not_blank(lines: DataFrame) -> DataFrame:
    """Every (line, column) whose value is missing, empty or white space only."""
    kept = lines.where(F.col("has_columns"))
    cells = kept.select(
        "file_path", "line_number",
        F.explode(F.array(
            F.struct(F.lit(KEY_COLUMN).alias("column"), F.col("circuit_id").alias("value")),
            F.struct(F.lit(TYPE_COLUMN).alias("column"), F.col("track_type").alias("value")),
        )).alias("cell"),
    ).select("file_path", "line_number", "cell.column", "cell.value")
    return cells.where(is_blank("value"))


def check_allowed(lines: DataFrame, allowed: tuple[str, ...] = ALLOWED_TRACK_TYPES) -> DataFrame:
    """Data lines whose track type is not exactly one of the allowed values."""
    kept = lines.where(F.col("has_columns"))
    bad = F.col("track_type").isNull() | ~F.col("track_type").isin(*allowed)
    return kept.where(bad).select("file_path", "line_number", "circuit_id", "track_type")


def quality_report(files: DataFrame) -> DataFrame:
    """One pass/fail row per lookup file combining the four checks over all loads."""
    lines = lookup_lines(files)
    shape = check_shape(files).groupBy("file_path").agg(F.lit(False).alias("shape_ok"))
    dup_ids = check_unique(lines).select("circuit_id", F.lit(True).alias("dup"))
    dups = (lines.where(F.col("has_columns")).join(dup_ids, "circuit_id", "inner")
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("duplicate_lines")))
    blanks = check_not_blank(lines).groupBy("file_path").agg(F.count(F.lit(1)).alias("blank_values"))
    disallowed = check_allowed(lines).groupBy("file_path").agg(F.count(F.lit(1)).alias("disallowed_types"))
    report = (files.select("file_path")
              .join(shape, "file_path", "left")
              .join(dups, "file_path", "left")
              .join(blanks, "file_path", "left")
              .join(disallowed, "file_path", "left"))
    report = report.select(
        "file_path",
        F.coalesce("shape_ok", F.lit(True)).alias("shape_ok"),
        F.coalesce("duplicate_lines", F.lit(0)).cast("long").alias("duplicate_lines"),
        F.coalesce("blank_values", F.lit(0)).cast("long").alias("blank_values"),
        F.coalesce("disallowed_types", F.lit(0)).cast("long").alias("disallowed_types"),
    )
    return report.withColumn(
        "passed",
        F.col("shape_ok") & (F.col("duplicate_lines") == 0) & (F.col("blank_values") == 0)
        & (F.col("disallowed_types") == 0))

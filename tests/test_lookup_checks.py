"""Track-type lookup parsing and data-quality checks on made-up lookup files with planted faults."""

from __future__ import annotations

import pytest

from pitwall.operators import lookup
from tests.builders import lookup_files_df

FILES = [
    ("/lk/00_initial_load.csv", 1, "circuit_Id,track_type\r\nalpha,permanent\r\nbeta,Street\r\nalpha,hybrid\r\n"),
    ("/lk/01_incremental_load_001.csv", 2, "track_type,circuit_Id\nstreet,gamma\n"),
    ("/lk/02_incremental_load_002.csv", 3, "circuit_Id,track_type,note\ndelta,oval,\"a, b\"\n ,street,x\n"),
    ("/lk/03_incremental_load_003.csv", 4, "circuit_Id,track_type\n\n"),
    ("/lk/04_incremental_load_004.csv", 5, "circuit_Id,track_type\nbeta,\nepsilon,  \n"),
]


@pytest.fixture(scope="module")
def files(spark):
    return lookup_files_df(spark, FILES)


def test_shape(files):
    got = {(r.file_path[4:], r.problem): (r.header, r.data_rows) for r in lookup.check_shape(files).collect()}
    assert got == {
        ("01_incremental_load_001.csv", "columns"): ("track_type,circuit_Id", 1),
        ("02_incremental_load_002.csv", "columns"): ("circuit_Id,track_type,note", 2),
        ("03_incremental_load_003.csv", "empty"): ("circuit_Id,track_type", 0),
    }


def test_unique_across_and_within_files(files):
    got = {r.circuit_id: (r.occurrences, r.files) for r in lookup.check_unique(lookup.lookup_lines(files)).collect()}
    assert got == {"alpha": (2, 1), "beta": (2, 2)}


def test_not_blank(files):
    got = sorted((r.file_path[4:], r.line_number, r.column, r.value)
                 for r in lookup.check_not_blank(lookup.lookup_lines(files)).collect())
    assert got == [("02_incremental_load_002.csv", 3, "circuit_Id", " "),
                   ("04_incremental_load_004.csv", 2, "track_type", ""),
                   ("04_incremental_load_004.csv", 3, "track_type", "  ")]


def test_allowed(files):
    got = sorted((r.file_path[4:], r.line_number, r.track_type)
                 for r in lookup.check_allowed(lookup.lookup_lines(files)).collect())
    assert got == [("00_initial_load.csv", 3, "Street"), ("02_incremental_load_002.csv", 2, "oval"),
                   ("04_incremental_load_004.csv", 2, ""), ("04_incremental_load_004.csv", 3, "  ")]


def test_quoted_fields_bind_by_header(files):
    lines = {(r.file_path[4:], r.line_number): (r.circuit_id, r.track_type)
             for r in lookup.lookup_lines(files).collect()}
    assert lines[("01_incremental_load_001.csv", 2)] == ("gamma", "street")
    assert lines[("02_incremental_load_002.csv", 2)] == ("delta", "oval")


def test_ingest_rows_and_latest(files):
    rows = lookup.track_type_rows(files)
    assert sorted(((r.circuit_id, r.track_type) for r in rows.collect()), key=str) == sorted([
        ("alpha", "hybrid"), ("alpha", "permanent"), ("beta", None), ("beta", "Street"), ("epsilon", "  ")], key=str)
    latest = {r.circuit_id: r.track_type for r in lookup.latest_track_type(rows).collect()}
    assert latest == {"alpha": "hybrid", "beta": None, "epsilon": "  "}
    changes = sorted(((r.circuit_id, r.old_type, r.new_type) for r in lookup.track_type_changes(rows).collect()),
                     key=str)
    assert changes == [("alpha", "permanent", "hybrid"), ("beta", "Street", None)]


def test_quality_report(files):
    got = {r.file_path[4:]: (r.shape_ok, r.duplicate_lines, r.blank_values, r.disallowed_types, r.passed)
           for r in lookup.quality_report(files).collect()}
    assert got == {
        "00_initial_load.csv": (True, 3, 0, 1, False),
        "01_incremental_load_001.csv": (False, 0, 0, 0, False),
        "02_incremental_load_002.csv": (False, 0, 1, 1, False),
        "03_incremental_load_003.csv": (False, 0, 0, 0, False),
        "04_incremental_load_004.csv": (True, 1, 2, 2, False),
    }


def test_rejected_files(files):
    got = sorted((r.file_path[4:], r.header) for r in lookup.rejected_lookup_files(files).collect())
    assert got == [("01_incremental_load_001.csv", "track_type,circuit_Id"),
                   ("02_incremental_load_002.csv", "circuit_Id,track_type,note")]

"""Reference SQL statements of job results, one ``sql/<job>.sql`` file per job.

Each statement computes the job's answer in plain SQL over the input tables
(registered as views named ``race_payloads``, ``track_type_files`` and so on) in
DuckDB's dialect. Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files("pitwall.plans").joinpath("sql", f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    folder = resources.files("pitwall.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}

"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from pitwall.plans import jobs, reference_sql
from tests.compare import assert_same, duck

# Columns holding the run time, which differs between engines by construction.
RUN_TIME_COLUMNS = ("refreshed_at",)
RUN_TIME_JOBS = {"driver_performance_summary", "driver_performance_summary_compat", "team_performance_summary",
                 "circuit_summary"}

NAMES = sorted(reference_sql.all_statements())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    import os

    from tests.conftest import data_dir

    root = os.path.join(data_dir(), folder)
    ignore = RUN_TIME_COLUMNS if name in RUN_TIME_JOBS else ()
    assert_same(getattr(jobs, name)(spark, root), duck(root), reference_sql.statement(name), ignore)

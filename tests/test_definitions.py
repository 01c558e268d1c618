"""Check that each job with a SQL definition matches it on the sample tables and on edge cases."""

import pytest

from lurewatch.cli import find_jobs
from lurewatch.definitions import has_definition
from tests.support import assert_matches_definition

JOBS = find_jobs()
JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_definition(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_definition(JOBS[name](spark, folder), folder, name)

"""Every job that has reference SQL gives the same rows as that SQL run by
DuckDB over the same tables."""

import pytest

from tests.support import assert_same, duck
from tubeledger.jobs import JOBS
from tubeledger.reference_sql import all_reference_sql, reference_sql

CHECKED = sorted(n for n in all_reference_sql() if n in JOBS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """The sf0.01 tables, and the small copy with NULLs, repeated rows and keys."""
    return f"{data_root.rstrip('/')}/{request.param}"


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def test_most_jobs_have_reference_sql():
    assert len(CHECKED) >= 45


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, tables, con, name):
    assert_same(JOBS[name](spark, tables), con, reference_sql(name))

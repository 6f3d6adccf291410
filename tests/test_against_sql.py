"""Each job over the test tables returns what its check SQL states."""

from __future__ import annotations

import pytest

from starmart.jobs import reports, reports_sql, staging, staging_sql, warehouse, warehouse_sql
from support import assert_same_rows, data_dir


def _cases(jobs, sqls, skip=()):
    names = sorted(n[: -len("_SQL")].lower() for n in dir(sqls) if n.endswith("_SQL"))
    return [(jobs, sqls, n) for n in names if hasattr(jobs, n) and n not in skip]


CASES = (
    _cases(reports, reports_sql)
    + _cases(staging, staging_sql)
    + _cases(warehouse, warehouse_sql)
)


@pytest.mark.parametrize("jobs,sqls,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_check_sql(spark, jobs, sqls, name):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(sqls, name.upper() + "_SQL"), folder)


@pytest.mark.parametrize("jobs,sqls,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_check_sql_on_odd_rows(spark, jobs, sqls, name):
    """The small copy with extra NULLs, repeated rows and repeated keys."""
    folder = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(sqls, name.upper() + "_SQL"), folder)

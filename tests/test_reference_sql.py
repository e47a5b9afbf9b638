"""Each job with reference SQL matches DuckDB over the same tables (sf0.01 and the odd tables)."""

import pytest

from compare import diff, duck
from customsflow.jobs import JOBS
from customsflow.plans.reference_sql import all_sql

SQL = all_sql()


@pytest.fixture(scope="module")
def cons(data_root):
    return {name: (f"{data_root}/{name}", duck(f"{data_root}/{name}")) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, cons, name, dataset):
    tables_dir, con = cons[dataset]
    problem = diff(JOBS[name](spark, tables_dir), con, SQL[name])
    assert problem is None, problem

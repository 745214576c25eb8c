"""Every query with independent SQL must return the same rows as that SQL, on the regular
tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from pricelake.plans import jobs
from pricelake.plans.oracle import oracle_queries
from tests.compare import diff, duck

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, tables_root, name, scale):
    tables_dir = os.path.join(tables_root, scale)
    df = getattr(jobs, name)(spark, tables_dir)
    problem = diff(df, duck(tables_dir), oracle_queries()[name])
    assert not problem, problem

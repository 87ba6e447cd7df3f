"""Every query with a SQL restatement matches DuckDB over the sf0.01 tables."""

import pytest

from tapwise import jobs
from tapwise.plans.oracles import oracle_queries

from oracle_compare import assert_same

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, ORACLES[name])

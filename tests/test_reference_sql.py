"""Every job that has reference SQL returns exactly what the SQL states."""

import pytest

from hirelake import queries as Q
from hirelake.operators import curation_sql, reports_sql, retrieval_sql, tracker_sql
from oracle import diff

CASES = {}
for module in (curation_sql, retrieval_sql, reports_sql, tracker_sql):
    CASES.update(module.REFERENCE_SQL)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    problems = diff(getattr(Q, name)(spark, sf001), sf001, CASES[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    problems = diff(getattr(Q, name)(spark, odd), odd, CASES[name])
    assert not problems, "\n".join(problems)

"""Every job with reference SQL returns the same rows as that SQL."""

import pytest

from rfmlab.plans import jobs
from rfmlab.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf_small, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, sf_small), sf_small, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, odd_dir), odd_dir, SQL[name])

"""Each job that has a plain-SQL statement matches it on the shipped snapshots."""

import pytest

from compare import assert_same_rows
from snapshots import data_dir
from coursepulse.catalog import JOBS
from coursepulse.plans.reference_sql import reference_sql, reference_sql_names

NAMES = reference_sql_names()


def test_every_statement_has_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, snapshot):
    base = data_dir(snapshot)
    assert_same_rows(JOBS[name](spark, base), base, reference_sql(name))

"""Every job with expected-result SQL returns exactly what the SQL computes.

Run over the smallest generated tables and over the small copy with NULLs,
repeated rows and repeated keys.
"""

import pytest

from compare import compare
from conftest import data_dir
from fieldsales.plans import jobs
from fieldsales.plans.expected_sql import expected_sql
from fieldsales.streaming import jobs as streaming

SQL = expected_sql()


def job_for(name):
    return getattr(jobs, name, None) or getattr(streaming, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, name, folder):
    root = data_dir(folder)
    msg = compare(job_for(name)(spark, root), root, SQL[name])
    assert msg is None, msg

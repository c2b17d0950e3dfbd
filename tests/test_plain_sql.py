"""Each job with a plain-SQL statement of its result must agree with it.

The SQL is written join-then-group, the way the result is defined, while
the jobs pre-aggregate and rank in skew-safe ways; agreement on the normal
and on the odd tables (nulls, repeated rows and keys) checks the plans.
"""

import pytest

from handloom.operators.sql_statements import all_sql, is_partial
from handloom.plans import jobs

from .helpers import duckdb_result, rows_of, spark_rows

SQL = all_sql()
JOB_NAMES = {"load_tables": "load_tables_job", "publish_snapshot": "publish_snapshot_job"}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_plain_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job = getattr(jobs, JOB_NAMES.get(name, name))
    expected = duckdb_result(path, SQL[name])
    result = job(spark, path)
    if is_partial(SQL[name]):
        result = result.select(*expected.columns)
    cols, got = spark_rows(result)
    want = rows_of(expected, cols)
    assert len(got) == len(want)
    assert got == want

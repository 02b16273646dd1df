"""Each job's result equals the DuckDB statement that states it, as a multiset of rows."""

import pytest

from ledgerlens.operators.check_sql import CHECK_SQL
from ledgerlens.plans import jobs

from util import bag, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_job_equals_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    rows = df.collect()
    res = duck(data_dir).sql(CHECK_SQL[name])
    assert df.columns == res.columns
    assert bag(rows) == bag(res.fetchall())

"""Each job equals its reference SQL on the sample tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import reference_queries

from .compare import assert_same_rows, rows_of_duck, rows_of_spark
from .conftest import data_dir, duck_for

SQL = reference_queries()
FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    con = duck_for(path)
    cols, expected = rows_of_duck(con, SQL[name])
    df = getattr(jobs, name)(spark, path)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(rows_of_spark(df), expected)

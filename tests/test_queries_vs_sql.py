"""Every job with reference SQL returns exactly what the SQL states, on the
regular tables and on the small copy with nulls, repeats and odd values."""

import os

import pytest

from shelfspark.plans import access, changes, reports, search
from shelfspark.plans.sql import load, names

from .helpers import diff, duck, rows_of_duck, rows_of_spark

JOBS = {}
for module in (reports, search, access, changes):
    for n in dir(module):
        f = getattr(module, n)
        if callable(f) and getattr(f, "__module__", "") == module.__name__ and not n.startswith("_"):
            JOBS[n] = f


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", names())
def test_matches_sql(spark, dataset, name):
    path, con = dataset
    df = JOBS[name](spark, path)
    got = rows_of_spark(df)
    want = rows_of_duck(con, load(name), df.columns)
    assert got == want, diff(got, want)

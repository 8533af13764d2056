"""Every job with a plain-SQL statement of its result agrees with that SQL run by DuckDB."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from casemart import jobs
from casemart.plans.reference_sql import REFERENCE_SQL


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    expected = [tuple(_norm(v) for v in r) for r in _duck(folder).execute(REFERENCE_SQL[name]).fetchall()]
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)

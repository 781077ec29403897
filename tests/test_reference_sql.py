"""Every query with reference SQL returns the same rows in Spark and in DuckDB."""

import decimal
import glob
import math
import os

import duckdb
import pytest

from spokewise.jobs import analytics, pipeline
from spokewise.plans import sql


def job(name):
    for module in (analytics, pipeline):
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(root):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    root = os.path.join(data_root, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sql.names())
def test_matches_reference(spark, tables, name):
    root, con = tables
    df = job(name)(spark, root)
    rel = con.execute(sql.statement(name))
    assert df.columns == [d[0] for d in rel.description]
    assert rows(df.collect()) == rows(rel.fetchall())


def test_every_reference_has_a_job():
    for name in sql.names():
        assert callable(job(name))

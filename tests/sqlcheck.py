"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, con, sql):
    got = multiset(df.collect())
    exp = multiset(con.execute(sql).fetchall())
    only_got = list((got - exp).items())[:3]
    only_exp = list((exp - got).items())[:3]
    assert got == exp, f"only in Spark: {only_got}; only in DuckDB: {only_exp}"

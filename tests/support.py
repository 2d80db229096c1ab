"""Helpers: compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from tubeledger.schemas import TABLES


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base_dir}/{t}.parquet')")
    return con


def assert_same(df, con, sql: str, drop: tuple[str, ...] = ()):
    if drop:
        df = df.drop(*drop)
    got = rows(df.collect())
    cur = con.execute(sql)
    want = rows(cur.fetchall())
    assert [d[0] for d in cur.description] == df.columns
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])

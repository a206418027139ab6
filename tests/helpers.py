"""Comparison helpers: run reference SQL in DuckDB and compare result multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from petreach.schemas import SOURCE_TABLES


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(v) for v in r) for r in res.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str):
    cols, rows = spark_rows(df)
    ocols, orows = duck_rows(folder, sql)
    assert cols == ocols
    a, b = Counter(rows), Counter(orows)
    assert a == b, f"spark-only {list((a - b).items())[:3]} oracle-only {list((b - a).items())[:3]}"
    return rows

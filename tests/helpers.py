"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from rxflow.sources.tables import ALL_TABLES, DERIVED_SCHEMAS


def canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        return ("n", str(decimal.Decimal(repr(round(v, 6))).normalize()))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("s", tuple(canon(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("s", tuple(canon(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(canon(x) for x in v))
    return ("x", str(v))


def _key(row):
    return repr(row)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (*ALL_TABLES, *DERIVED_SCHEMAS):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_matches_sql(df, folder: str, sql: str):
    got = sorted((tuple(canon(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(canon(x) for x in r) for r in duck_rows(folder, sql)), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"

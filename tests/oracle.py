"""Comparing DataFrames with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, Decimal):
        return ("d", str(value.normalize()) if value == value else "nan")
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return ("d", str(Decimal(value).normalize()))
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> None:
    got = rows_of(df)
    want = sql_rows(con, sql)
    if columns is not None:
        assert df.columns == columns
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )

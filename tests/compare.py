"""Compare a Spark result with a DuckDB statement of the same rules."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from tests.conftest import TABLE_NAMES


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, tables_dir)
    actual = [tuple(r) for r in df.collect()]
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == [tuple(_norm(v) for v in r) for r in expected]
        return
    a, e = normalized(actual), normalized(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )

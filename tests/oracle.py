"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def canon(v, digits: int = 9):
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, int):
        return ("n", str(Decimal(v)))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(canon(x, digits) for x in v))
    return ("s", str(v))


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, tables_dir: str, nonempty: bool = True) -> int:
    scols, srows = rows_of(spark_df)
    dcols, drows = duck(sql, tables_dir)
    assert scols == dcols, (scols, dcols)
    a = sorted(tuple(canon(x) for x in r) for r in srows)
    b = sorted(tuple(canon(x) for x in r) for r in drows)
    if nonempty:
        assert a, "empty result"
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_s}; duckdb only {only_d}")
    return len(a)

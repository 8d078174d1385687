"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("yellow_tripdata", "yellow_tripdata_legacy", "taxi_zone_lookup", "earlier_zone_lookup", *(f"trip_delivery_2026_0{m}" for m in range(1, 6)))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent <= -2 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(r):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def _rows(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return _rows(con.execute(sql).fetchall())


def assert_same(df, con, sql, columns_only: bool = False):
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    assert df.columns == duck_cols, (df.columns, duck_cols)
    if columns_only:
        return
    left, right = spark_rows(df), duck_rows(con, sql)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert _same(a, b), (a, b)

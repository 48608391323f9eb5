"""Compare a Spark result with a DuckDB result as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = ("raw_clients", "raw_purchases", "served_dim_client", "served_kpis", "api_payloads")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_cols, spark_rows, duck_cols, duck_rows, json_cols=()):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    def prep(rows):
        out = []
        for r in rows:
            vals = []
            for c, v in zip(spark_cols, r):
                v = _norm(v)
                if c in json_cols and v is not None:
                    v = json.dumps(json.loads(v), sort_keys=True)
                vals.append(v)
            out.append(tuple(vals))
        return sorted(out, key=_sort_key)
    a, b = prep(spark_rows), prep(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), f"first differing row:\n spark {x}\n sql   {y}"

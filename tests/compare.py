"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb
import pandas as pd

TABLES = [
    "products", "stock", "web_orders", "order_lines", "pos_sales", "shoppers", "staff",
    "sale_requests", "carts", "product_feed", "api_requests",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, (decimal.Decimal,)):
        return f"{value:.2f}" if value == value.quantize(decimal.Decimal("0.01")) else str(value.normalize())
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, (int,)):
        return int(value)
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, dict):
        return {k: _norm(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        return [_norm(v) for v in list(value)]
    return value


def rows_of(records: list[dict], columns: list[str]) -> list[str]:
    out = []
    for rec in records:
        out.append(json.dumps([_norm(rec[c]) for c in columns], sort_keys=True, default=str))
    return sorted(out)


def spark_rows(df) -> tuple[list[str], list[str]]:
    columns = df.columns
    records = [r.asDict(recursive=True) for r in df.collect()]
    return columns, rows_of(records, columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[str]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    records = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(records, columns)


def assert_same(df, con, sql: str) -> None:
    columns, got = spark_rows(df)
    want = duck_rows(con, sql, columns)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}"
        )

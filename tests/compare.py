"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


def duck_rows(root: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if hasattr(value, "timestamp") and hasattr(value, "tzinfo"):
        import datetime as dt
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(round(value.timestamp() * 1_000_000))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _order_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = float(f"{v:.6g}")
        out.append((v is None, type(v).__name__, v if v is not None else 0))
    return tuple(out)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_order_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same(spark_rows, duck, label: str = "") -> None:
    a = normalise(spark_rows)
    b = normalise(duck)
    same = len(a) == len(b) and all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y))
                                    for x, y in zip(a, b))
    if not same:
        sa, sb = set(a), set(b)
        only_a = sorted(sa - sb, key=str)[:5]
        only_b = sorted(sb - sa, key=str)[:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; only spark {only_a}; "
                             f"only duckdb {only_b}")

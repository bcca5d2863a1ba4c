"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = [
    "device_registry",
    "telemetry_readings",
    "reading_arrivals",
    "device_signups",
    "rollup_snapshot",
    "watchlists",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc)
    if hasattr(v, "is_integer") and isinstance(v, float):
        return v
    if v.__class__.__name__ == "Decimal":
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((1, v))
    return tuple((k, str(x)) if not isinstance(x, (int, float)) else (k, x) for k, x in out)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Assert that ``df`` and ``sql`` return the same columns and the same rows.

    Rows are compared as multisets unless ``ordered``; floats within a relative
    1e-9, NaN equal to NaN. Returns the number of rows compared.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert len(a) == len(b)
        for c, x, y in zip(s_cols, a, b):
            assert _same(x, y), f"row {i} column {c}: spark={x!r} duckdb={y!r}\n{a}\n{b}"
    return len(s_rows)

"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("sensor_messages", "reading_archive", "device_registry", "sensor_models", "sensor_log")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, columns) -> list[tuple]:
    """Collected rows (small results only): NULL stays None, NaN stays NaN."""
    return [tuple(_norm(x) for x in row) for row in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns) -> list[tuple]:
    rel = con.sql(sql)
    return [tuple(_norm(x) for x in row) for row in rel.select(*[f'"{c}"' for c in columns]).fetchall()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "NaN") if math.isnan(v) else (2, round(v, 6)))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def diff(expected: list[tuple], got: list[tuple], rel: float = 1e-9, limit: int = 5):
    """Rows that differ after sorting both sides; floats compare within ``rel``."""
    if len(expected) != len(got):
        return [("row count", len(expected))], [("row count", len(got))]
    e, g = sorted(expected, key=_sort_key), sorted(got, key=_sort_key)
    bad = [(x, y) for x, y in zip(e, g) if len(x) != len(y) or not all(_same(a, b, rel) for a, b in zip(x, y))]
    return [x for x, _ in bad[:limit]], [y for _, y in bad[:limit]]

"""Run reference SQL in DuckDB over the exported tables and normalise its rows."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["verdict_log", "action_log", "state_lookups", "trigger_log"]


def run(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [norm(r) for r in con.sql(sql).fetchall()]


def norm(value):
    """Hashable, comparable values: dicts and lists to tuples, times to naive UTC,
    floats rounded, bytes as bytes."""
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and not math.isnan(value):
        return round(value, 9)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value

"""Shared helpers for comparing Spark results with the replay model."""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import Row


def raw_records(path: str) -> list[dict]:
    """Raw log records read without Spark, timestamps as naive UTC."""
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        r["timestamp"] = _naive(r["timestamp"])
    return rows


def _naive(ts):
    if isinstance(ts, datetime) and ts.tzinfo is not None:
        return ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def plain(value):
    """Spark values as hashable Python values: rows and lists become tuples."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    return _naive(value)


def rows_of(df) -> list[tuple]:
    return [plain(r) for r in df.collect()]

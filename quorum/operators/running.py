"""Running (prefix) aggregates per key that stay balanced under key skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so
one hot transfer holding a third of a log would serialise the whole job. Sums, counts
and maxima are associative, so we scan in two levels instead:

1. Cut each key's rows into chunks along a column that never decreases in the scan
   order (an offset range, a time bucket). Within a (key, chunk) the running value
   comes from a window; rows of a hot key now spread over many tasks.
2. Total each chunk (a partial aggregation, combined map-side) and take the running
   total of the *earlier* chunks of the key over that small table.
3. Join the two on (key, chunk) and combine: earlier chunks + running value within.

The chunk table has one row per (key, chunk), so it grows with the number of keys, not
with the size of the hottest key. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_scan_chunk"


def offset_chunk(offset_col: str = "offset", width: int = 1 << 20) -> Column:
    """Chunk rows by broker offset ranges of ``width`` (monotone in arrival order)."""
    return F.floor(F.col(offset_col) / F.lit(width)).cast("bigint")


def time_chunk(ts: Column, width_seconds: int = 3600) -> Column:
    """Chunk rows by event-time buckets of ``width_seconds``."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def running_scan(df: DataFrame, key: str | list[str], order: list[str], chunk: Column,
                 sums: dict[str, Column] | None = None,
                 maxes: dict[str, Column] | None = None,
                 inclusive: bool = True) -> DataFrame:
    """Add running sums and maxima per ``key`` in ``order``.

    ``chunk`` must never decrease along ``order`` within a key. ``sums`` and ``maxes`` map
    output names to per-row values; maxima may be structs (compared field by field), which
    lets a scan carry "the last row so far" as the max of (position, ...). With
    ``inclusive=False`` each row sees only the rows before it (sums start at 0, maxima
    at null), e.g. the previous row as the exclusive max of (position, value).
    """
    sums, maxes = sums or {}, maxes or {}
    keys = [key] if isinstance(key, str) else list(key)
    vals = {**{f"_sv_{n}": c for n, c in sums.items()}, **{f"_mv_{n}": c for n, c in maxes.items()}}
    base = df.select("*", chunk.alias(_CHUNK), *[c.alias(n) for n, c in vals.items()])

    within = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    inner = base.select(
        *[c for c in df.columns], _CHUNK,
        *[F.sum(f"_sv_{n}").over(within).alias(f"_si_{n}") for n in sums],
        *[F.max(f"_mv_{n}").over(within).alias(f"_mi_{n}") for n in maxes])

    totals = base.groupBy(*keys, _CHUNK).agg(
        *[F.sum(f"_sv_{n}").alias(f"_st_{n}") for n in sums],
        *[F.max(f"_mv_{n}").alias(f"_mt_{n}") for n in maxes])
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *keys, _CHUNK,
        *[F.sum(f"_st_{n}").over(earlier).alias(f"_sp_{n}") for n in sums],
        *[F.max(f"_mt_{n}").over(earlier).alias(f"_mp_{n}") for n in maxes])

    joined = inner.join(prior, [*keys, _CHUNK], "left")
    return joined.select(
        *df.columns,
        *[(F.coalesce(F.col(f"_sp_{n}"), F.lit(0)) + F.coalesce(F.col(f"_si_{n}"), F.lit(0))).alias(n)
          for n in sums],
        *[F.greatest(F.col(f"_mp_{n}"), F.col(f"_mi_{n}")).alias(n) for n in maxes])

"""Building ordered lists without windows over a whole key.

Aggregates are prefixes of a key's arrival sequence: the first ``L`` entries. Each row of
a log already knows its position (from :func:`running_scan`), so a request for a prefix
of length ``L`` expands to the positions ``1..L`` and meets the entries by an equi-join
on (key, position). That key is unique per entry, so no task ever holds more than the
lists it must output, however skewed the transfer ids are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(entry: Column, order: Column) -> Column:
    """Aggregate: ``entry`` values sorted by ``order`` (collect, then sort the array)."""
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("o"), entry.alias("e"))))
    return F.transform(pairs, lambda x: x["e"])


def gather_prefixes(requests: DataFrame, request_key: list[str], key: str, length: str,
                    entries: DataFrame, position: str, entry: str, out: str) -> DataFrame:
    """For each request, the list of entries at positions 1..``length`` of its key.

    ``requests`` has one row per ``request_key`` (which includes ``key``); ``entries``
    has one row per (``key``, ``position``). Requests with length 0 get an empty list.
    The other request columns are carried through the grouping, so the result needs no
    join back to the requests.
    """
    carried = [c for c in requests.columns if c not in request_key]
    wanted = requests.select(
        *request_key, *carried,
        F.explode_outer(F.when(F.col(length) >= 1, F.sequence(F.lit(1).cast("bigint"),
                                                               F.col(length).cast("bigint"))))
        .alias("_pos"))
    items = entries.select(F.col(key), F.col(position).cast("bigint").alias("_pos"),
                           F.col(entry).alias("_entry"))
    met = wanted.join(items, [key, "_pos"], "left")
    lists = met.groupBy(*request_key).agg(
        *[F.first(c).alias(c) for c in carried],
        F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(),
                                           F.struct("_pos", "_entry")))).alias("_pairs"))
    return lists.select(*request_key, *carried, F.transform("_pairs", lambda x: x["_entry"]).alias(out))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a global total, a horizon) to every row.

    Each column becomes a scalar subquery: Spark computes the aggregate once (partial
    aggregation first) and inlines the value, so no join and no shuffle of ``df``.
    """
    out = df
    for name in one_row.columns:
        out = out.withColumn(name, one_row.select(name).scalar())
    return out

"""Exact medians per group that stay balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.operators.running import running_scan


def grouped_median(rows: DataFrame, keys: list[str], value: str, out: str, chunk: Column | None = None) -> DataFrame:
    """The exact median of ``value`` for each group of ``keys`` (equal nulls are one group): the mean of the middle two if
    their number is even.

    Equal values are counted first. A running count over the distinct ones then finds the middle places, in chunks
    of the value (by default 60 wide), so no task sorts a whole group.
    """
    group = F.struct(*keys).alias("_group")
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    reached = running_scan(counts, "_group", ["_value"], F.floor(F.col("_value") / 60) if chunk is None else chunk, sums={"_upto": F.col("_n")})
    size = counts.groupBy("_group").agg(F.sum("_n").alias("_size"))
    low, high = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    before = F.col("_upto") - F.col("_n")
    holds = [((before < place) & (F.col("_upto") >= place)).cast("int") for place in (low, high)]
    middle = reached.join(size, "_group").select("_group", "_value", (holds[0] + holds[1]).alias("_times")).where("_times > 0")
    return (middle.groupBy("_group").agg((F.sum(F.col("_value") * F.col("_times")) / 2).alias(out))
            .select(*[F.col(f"_group.{k}").alias(k) for k in keys], out))

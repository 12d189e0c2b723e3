"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.session import write_and_reread


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction: hang the neighbours of every node on the smallest of them.

    The large star moves neighbours above the node, the small star those below it and the node itself.
    Minima are pre-aggregated and joined back, so a node with very many links is split over tasks.
    """
    both = links if not large else links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    moved = both.join(least, "high")
    if large:
        return moved.where("low > high").select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
    return (moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select("high", F.col("least").alias("low"))).where("high > low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that ``links`` names.

    ``links`` has two comparable columns; their names do not matter, and rows may repeat, be reversed,
    link a node to itself or hold nulls (those last two are left out). Returns ``node`` and
    ``component``, the smallest node that it can reach. Large-star and small-star contractions
    alternate until nothing changes, which takes about as many rounds as the logarithm of the
    longest path.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = write_and_reread(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                           .where("high > low").distinct(), "links")
    while True:
        after = write_and_reread(_star(_star(now, True).distinct(), False).distinct(), "links")
        changed = after.join(now, ["high", "low"], "left_anti").isEmpty() and after.count() == now.count()
        now = after
        if changed:
            break
    roots = now.select(F.col("low").alias("node")).distinct()
    return (now.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))

"""Exact top-k search by inner product.

Vectors are cut into segments. With the segment means and deviations of two vectors, their inner
product is at most ``sum(length * (mean * mean + deviation * deviation))``, which is the lower bound on
their distance put the other way round. The bounds are taken from coarse to fine segments; only
vectors that may still beat the best ones found are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
ROW_BLOCK = 4096
SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their inner products bound the vectors'."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    length = np.diff(edges)
    mean = np.add.reduceat(vectors, edges[:-1], axis=1) / length
    rest = (vectors - np.repeat(mean, length, axis=1)) ** 2
    return np.hstack([mean * np.sqrt(length), np.sqrt(np.add.reduceat(rest, edges[:-1], axis=1))])


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the k rows with the largest inner products, ties to smaller ids, itself left out."""
    levels = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in SEGMENTS if s < rows.shape[1]]
    found = []
    for q in range(len(queries)):
        left = np.flatnonzero(ids != query_ids[q])
        least = -np.inf
        for of_queries, of_rows in levels:
            bound = of_rows[left] @ of_queries[q]
            if len(left) > k:
                likely = left[np.argpartition(-bound, k - 1)[:k]]
                least = max(least, (rows[likely] @ queries[q]).min())
                left = left[bound >= least - 1e-9 * (1 + abs(least))]
        score = rows[left] @ queries[q]
        order = np.lexsort((ids[left], -score))[:k]
        found.append((np.full(len(order), query_ids[q]), ids[left][order], score[order]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k rows with the largest inner products for each query.

    Both frames have ``id`` (long) and ``vector`` (array of double). Every query block meets every row
    block in a group of its own, so no task holds more than one of each. Scores are exact for integer
    components whose products sum to less than 2**53. Rows with the query's own id are left out, ties go to the
    smaller id, and vectors of other lengths than the query's take no part. Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``; a query with fewer than k partners has them all.
    """
    query_blocks, row_blocks = (max(1, -(-frame.count() // size)) for frame, size in ((queries, QUERY_BLOCK), (rows, ROW_BLOCK)))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return frame.select("id", "vector", F.size("vector").alias("length"),
                            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        held = [(t.column("id").to_numpy(), t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
                for t in (left, right)]
        return pa.table(dict(zip(("query_id", "id", "score"), best_of_block(*held[0], *held[1], k), strict=True)))

    cell = ["query_block", "row_block", "length"]
    best = (dealt(queries, cell[0], query_blocks, cell[1], row_blocks).groupBy(*cell)
            .cogroup(dealt(rows, cell[1], row_blocks, cell[0], query_blocks).groupBy(*cell))
            .applyInArrow(search, "query_id long, id long, score double"))
    ranked = best.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty and free of null, infinite and not-a-number components."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 5 best partners, in 1/256 steps, of every fiftieth embedding among all others."""
    rows = (spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable(F.col("embedding")))
            .select(F.col("vec_id").alias("id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector")))
    return (top_k(rows.where("id % 50 = 0"), rows, 5)
            .select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score")))

"""Passing a log on in the order of its offsets, however unevenly its partitions are read.

Records of one transfer may lie in several partitions, and a job that counts them has to see them in order. A
record is held back until every partition has been read beyond its offset; what is passed on then
follows all that was passed on before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum.schemas import LOG_SCHEMA
from quorum.streaming.tables import publish_batch, read_version, write_version

SEEN_SCHEMA = "partition int, seen bigint"


def ordered_log_path(work_dir: str) -> str:
    """Where the records are passed on: files of a log, one folder for each micro-batch."""
    return f"{work_dir}/records"


def start_ordering(log: DataFrame, partitions: int, work_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass on the records of a log with so many partitions in ascending order of their offsets.

    Only the records that a slower partition holds back are kept and read again, not the log's history. Call
    :func:`release_rest` when the log has ended.
    """
    def pass_on(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = read_version(spark, f"{work_dir}/held", LOG_SCHEMA, batch_id)
        seen = read_version(spark, f"{work_dir}/seen", SEEN_SCHEMA, batch_id)
        seen = (seen.unionByName(batch.select("partition", F.col("offset").alias("seen"))).groupBy("partition").agg(F.max("seen").alias("seen")))
        write_version(seen, f"{work_dir}/seen", batch_id)
        least = read_version(spark, f"{work_dir}/seen", SEEN_SCHEMA, batch_id + 1).agg(F.count("*"), F.min("seen")).first()
        beyond = F.col("offset") > (least[1] if least[0] >= partitions else -1)
        both = held.unionByName(batch.select(*held.columns))
        write_version(both.where(beyond), f"{work_dir}/held", batch_id)
        publish_batch(both.where(~beyond), ordered_log_path(work_dir), f"{work_dir}/written", f"batch-{batch_id:012d}")

    return (log.writeStream.foreachBatch(pass_on).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def release_rest(spark: SparkSession, work_dir: str) -> None:
    """Pass on what is still held back, once, after the last run of :func:`start_ordering`."""
    publish_batch(read_version(spark, f"{work_dir}/held", LOG_SCHEMA, 1 << 62), ordered_log_path(work_dir), f"{work_dir}/written", "rest")

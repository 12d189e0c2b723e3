"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans shuffles at run time and splits skewed
# join partitions; the RocksDB provider keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "quorum",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``driver_memory`` only applies when this call starts the JVM (a local run); on a
    cluster the submit-time settings decide.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_keyed_state(spark: SparkSession) -> None:
    """Choose the state store that stateful stream processors need; call before starting one."""
    name = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(name, RECOMMENDED_CONF[name])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when neither
    it nor a checkpoint folder of the context is set (a local run) do we pick a fresh
    local folder and register it with ``SparkContext.setCheckpointDir`` (the setting
    itself cannot change once the context runs).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quorum-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root


_kept: ContextVar[list[DataFrame] | None] = ContextVar("kept", default=None)


def keep(df: DataFrame) -> DataFrame:
    """Cache a frame that several branches of one job read (memory, then disk).

    Inside :func:`caches_released` the cache ends with the block; elsewhere it lasts as long as the session.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if (owned := _kept.get()) is not None:
        owned.append(df)
    return df


@contextmanager
def caches_released() -> Iterator[None]:
    """Drop every frame that :func:`keep` caches inside the block; write the block's results before it ends."""
    owned: list[DataFrame] = []
    token = _kept.set(owned)
    try:
        yield
    finally:
        _kept.reset(token)
        for df in reversed(owned):
            df.unpersist()


def write_and_reread(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared work folder and return it as read from there.

    Later steps then neither repeat its work nor depend on blocks held by one executor.
    """
    path = f"{fresh_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

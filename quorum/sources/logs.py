"""Record logs with the columns of a message-broker topic.

A log is any source yielding ``key, value, topic, partition, offset, timestamp,
timestampType``: a Kafka topic (``format="kafka"``), or an export of one in Parquet,
ORC or JSON files. Readers and writers take the format and its options as arguments, so
the same job runs on a broker or on files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.schemas import LOG_COLUMNS, LOG_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.<fmt>``."""
    return spark.read.format(fmt).load(f"{tables_dir.rstrip('/')}/{name}.{fmt}")


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a whole log as a batch DataFrame with the seven topic columns.

    For ``fmt="kafka"`` pass the usual ``kafka.bootstrap.servers`` / ``subscribe``
    options; the Kafka source already yields these columns.
    """
    reader = spark.read.format(fmt).options(**options)
    df = reader.load() if fmt == "kafka" else reader.load(path)
    return df.select(*LOG_COLUMNS)


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a log as a stream. File sources need the fixed schema; Kafka brings its own."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return reader.load().select(*LOG_COLUMNS)
    return reader.schema(LOG_SCHEMA).load(path).select(*LOG_COLUMNS)


JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def encode_value(payload: Column) -> Column:
    """A struct as JSON text with every field written, nulls and empty lists included."""
    return F.to_json(payload, JSON_OPTIONS)


def keyed_json_records(df: DataFrame, key: Column, payload: Column, topic: str,
                       order: list[Column], extra: list[Column] | None = None) -> DataFrame:
    """Rows as topic records: ``key`` and JSON ``value`` as text.

    All records of one key go to one output partition, sorted by ``order`` (arrival
    order), so a consumer of that partition sees each transfer's records in sequence.
    """
    return (df.repartition(key)
            .sortWithinPartitions(key, *order)
            .select(key.cast("string").alias("key"), encode_value(payload).alias("value"),
                    F.lit(topic).alias("topic"), *(extra or [])))


def write_json_log(records: DataFrame, path: str, fmt: str = "json", mode: str = "errorifexists",
                   **options) -> None:
    """Write keyed records (``key``, ``value``, ...) to files or, with ``fmt="kafka"``, a topic.

    By default an existing folder is an error: nothing the caller already has is replaced."""
    if fmt == "kafka":
        records.select("key", "value").write.format("kafka").options(**options).save()
        return
    records.write.format(fmt).options(**options).mode(mode).save(path)


def read_json_log(spark: SparkSession, path: str, payload_schema: str, fmt: str = "json",
                  **options) -> DataFrame:
    """Read back a keyed log written by :func:`write_json_log`; the payload is parsed into
    ``payload`` with the given schema."""
    df = spark.read.format(fmt).options(**options).schema("key string, value string, topic string").load(path)
    return df.withColumn("payload", F.from_json("value", payload_schema, JSON_OPTIONS))

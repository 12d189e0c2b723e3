"""Loading the exported topics and flattening decoded records for the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import action_ids, rule_ids
from quorum.sources import read_log, split_action_results, split_verdicts

VERDICT_LOG = "verdict_log"
ACTION_LOG = "action_log"
STATE_LOOKUPS = "state_lookups"


@dataclass
class Logs:
    """The two topics, raw and decoded."""
    verdict_raw: DataFrame
    action_raw: DataFrame
    verdicts: DataFrame
    verdict_rejects: DataFrame
    actions: DataFrame
    action_rejects: DataFrame


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_logs(spark: SparkSession, tables_dir: str, until: datetime | None = None) -> Logs:
    """Read and decode both topics exported as Parquet under ``tables_dir``.

    With ``until``, only records with timestamp at most ``until`` are read; the predicate
    is pushed into the Parquet scan.
    """
    verdict_raw = read_log(spark, table_path(tables_dir, VERDICT_LOG))
    action_raw = read_log(spark, table_path(tables_dir, ACTION_LOG))
    if until is not None:
        cut = F.lit(until).cast("timestamp")
        verdict_raw = verdict_raw.where(F.col("timestamp") <= cut)
        action_raw = action_raw.where(F.col("timestamp") <= cut)
    verdicts, verdict_rejects = split_verdicts(verdict_raw)
    actions, action_rejects = split_action_results(action_raw)
    return Logs(verdict_raw, action_raw, verdicts, verdict_rejects, actions, action_rejects)


def verdict_rows(decoded: DataFrame) -> DataFrame:
    """Decoded verdicts flattened to the fields the jobs use."""
    return decoded.select(
        "transfer_id", "partition", "offset", "ts", "matched",
        F.col("rule.id").alias("rule_id"),
        action_ids(F.col("rule.actions")).alias("action_ids"),
        rule_ids(F.col("candidate.rules")).alias("declared_rule_ids"),
        F.size("candidate.rules").cast("bigint").alias("declared_count"))


def action_rows(decoded: DataFrame) -> DataFrame:
    """Decoded action results flattened to the fields the jobs use."""
    return decoded.select(
        "transfer_id", "partition", "offset", "ts", "action_id",
        F.col("rule.id").alias("rule_id"), "status")

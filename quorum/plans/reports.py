"""Reports over the topics and decoded records: producer quality, skew and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.functions import rule_ids
from quorum.operators import offset_chunk, running_scan, time_chunk
from quorum.operators.collect import attach_one_row
from quorum.plans.inputs import Logs, load_logs, verdict_rows
from quorum.plans.rules import OFFSET_CHUNK, complete_rules
from quorum.session import caches_released, fresh_work_dir, keep
from quorum.sources.decode import ACTION_COLUMNS, VERDICT_COLUMNS, compose_checked_sql
from quorum.sources.logs import keyed_json_records, write_json_log

def _valid_records(logs: Logs) -> DataFrame:
    """Valid records of both topics: source, topic name, ids, key and timestamp."""
    v = logs.verdicts.select(F.lit("verdicts").alias("source"), "partition", "offset", "ts",
                             "record_key", "transfer_id")
    a = logs.actions.select(F.lit("actions").alias("source"), "partition", "offset", "ts",
                            "record_key", "transfer_id")
    return v.unionByName(a)


def _raw_records(logs: Logs) -> DataFrame:
    return logs.verdict_raw.unionByName(logs.action_raw)


# Decoding outputs --------------------------------------------------------------------

def decode_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid verdict as a typed row; invalid records are written to a table of rejects."""
    logs = load_logs(spark, tables_dir)
    logs.verdict_rejects.write.parquet(f"{fresh_work_dir(spark, 'decode-verdicts')}/rejects")
    return logs.verdicts.select(*VERDICT_COLUMNS)


def decode_action_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid action result as a typed row; invalid records are written to a table of rejects."""
    logs = load_logs(spark, tables_dir)
    logs.action_rejects.write.parquet(f"{fresh_work_dir(spark, 'decode-action-results')}/rejects")
    return logs.actions.select(*ACTION_COLUMNS)


def quarantine_rejects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid record of both topics with its reason, written to its own table."""
    path = f"{fresh_work_dir(spark, 'quarantine')}/rejects"
    with caches_released():
        logs = load_logs(spark, tables_dir)
        logs.verdict_rejects.unionByName(logs.action_rejects).write.parquet(path)
    return spark.read.parquet(path)


def reject_reason_counts(logs: Logs) -> DataFrame:
    """Invalid records per topic and reason, with their share of the topic's records."""
    rejects = logs.verdict_rejects.unionByName(logs.action_rejects)
    per_topic = _raw_records(logs).groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    counts = rejects.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))
    return (counts.join(per_topic, "topic")
            .select("topic", "reason", "records", (F.col("records") / F.col("_all")).alias("share")))


def reject_reason_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_reason_counts(load_logs(spark, tables_dir))


def publish_results(verdicts: DataFrame, topic: str = "risk.rule-verdicts.clean.v1") -> DataFrame:
    """Valid verdicts as clean keyed JSON records (defaults filled, unknown fields dropped),
    all records of one transfer in one output partition, in arrival order."""
    return keyed_json_records(
        verdicts, F.col("transfer_id"), F.struct("rule", "candidate", "matched"), topic,
        [F.col("offset"), F.col("partition")],
        extra=[F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")])


def publish_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the verdict topic clean; returns the records as written."""
    path = f"{fresh_work_dir(spark, 'publish')}/verdicts"
    with caches_released():
        write_json_log(publish_results(load_logs(spark, tables_dir).verdicts), path)
    return (spark.read.schema("key string, value string, topic string, source_partition int, source_offset bigint")
            .json(path).select("key", "value", "source_partition", "source_offset"))


# Topic bookkeeping -------------------------------------------------------------------

def topic_offset_ranges(logs: Logs) -> DataFrame:
    """Per topic partition: record count, offset range, offsets missing inside it, times."""
    agg = _raw_records(logs).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"))
    return agg.select("topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                      "min_ts", "max_ts")


def topic_offset_ranges_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_offset_ranges(load_logs(spark, tables_dir))


# Hours of event time after which a record counts as late.
LATE_DELAY_HOURS = 24


def late_records(logs: Logs, delay_hours: float = LATE_DELAY_HOURS,
                 chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """Records more than ``delay_hours`` behind the greatest timestamp already seen in
    their topic partition (over all records, valid or not)."""
    raw = _raw_records(logs).select("topic", "partition", "offset", "timestamp")
    seen = running_scan(raw, ["topic", "partition"], ["offset"], offset_chunk("offset", chunk_width),
                        maxes={"max_before": F.col("timestamp")}, inclusive=False)
    delay = F.expr(f"INTERVAL {int(delay_hours * 3600)} SECONDS")
    late = seen.where(F.col("max_before").isNotNull() & (F.col("timestamp") < F.col("max_before") - delay))
    lag = (F.unix_micros("max_before") - F.unix_micros("timestamp")) / F.lit(1_000_000)
    return late.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "max_before",
                       F.floor(lag).cast("bigint").alias("lag_seconds"))


def late_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records(load_logs(spark, tables_dir))


def _copies(logs: Logs) -> DataFrame:
    return _raw_records(logs).groupBy("topic", "key", "value", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("offset", "partition", "timestampType")).alias("_first"))


def redelivered_records(logs: Logs) -> DataFrame:
    """Records delivered more than once: equal key, value and timestamp within a topic."""
    return (_copies(logs).where(F.col("copies") >= 2)
            .select("topic", F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"), "copies"))


def redelivered_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivered_records(load_logs(spark, tables_dir))


def dedupe_redeliveries(logs: Logs) -> DataFrame:
    """Each topic with repeated deliveries removed, keeping the earliest copy unchanged."""
    return _copies(logs).select("key", "value", "topic", F.col("_first.partition").alias("partition"),
                                F.col("_first.offset").alias("offset"), "timestamp",
                                F.col("_first.timestampType").alias("timestampType"))


def first_deliveries(logs: Logs) -> DataFrame:
    """Topic, partition and offset of the records that :func:`dedupe_redeliveries` keeps.

    Records are told apart by a digest, so their values aren't moved.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct("key", "value", F.unix_micros("timestamp").alias("us"))), 256))
    return (_raw_records(logs).groupBy("topic", digest.alias("digest")).agg(F.min(F.struct("offset", "partition")).alias("_first"))
            .select("topic", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset")))


def dedupe_redeliveries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated logs, written per topic and read back."""
    path = f"{fresh_work_dir(spark, 'dedupe')}/logs"
    with caches_released():
        dedupe_redeliveries(load_logs(spark, tables_dir)).write.partitionBy("topic").parquet(path)
    return spark.read.parquet(path).select("key", "value", "topic", "partition", "offset", "timestamp",
                                           "timestampType")


# Keys and skew -----------------------------------------------------------------------

def key_mismatches(logs: Logs) -> DataFrame:
    """Valid records whose broker key is missing or differs from the payload's transfer id."""
    return _mismatched(logs)


def _mismatched(logs: Logs) -> DataFrame:
    cols = ["topic", "partition", "offset", "record_key", "transfer_id"]
    rows = logs.verdicts.select(*cols).unionByName(logs.actions.select(*cols))
    return rows.where(F.col("record_key").isNull() | (F.col("record_key") != F.col("transfer_id")))


def key_mismatches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mismatched(load_logs(spark, tables_dir))


def undefined_transfer_records(logs: Logs) -> DataFrame:
    """Valid records without a transfer id, per topic and broker key."""
    cols = ["topic", "record_key", "transfer_id", "ts"]
    rows = logs.verdicts.select(*cols).unionByName(logs.actions.select(*cols))
    return rows.where(F.col("transfer_id") == "undefined").groupBy("topic", "record_key").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def undefined_transfer_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undefined_transfer_records(load_logs(spark, tables_dir))


def _record_counts(logs: Logs) -> DataFrame:
    return _valid_records(logs).groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("source") == "verdicts").cast("bigint")).alias("verdicts"),
        F.sum((F.col("source") == "actions").cast("bigint")).alias("actions"))


def _total_valid(logs: Logs) -> DataFrame:
    return _valid_records(logs).agg(F.count(F.lit(1)).alias("_n"))


def hot_transfer_keys(logs: Logs, top: int = 10) -> DataFrame:
    """The ``top`` transfer ids with the most valid records (a top-k report)."""
    counts = attach_one_row(_record_counts(logs), _total_valid(logs))
    best = counts.orderBy(F.col("records").desc(), F.col("transfer_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("transfer_id").asc()))
    return best.select(rank.alias("rank"), "transfer_id", "records", "verdicts", "actions",
                       (F.col("records") / F.col("_n")).alias("share"))


def hot_transfer_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_transfer_keys(load_logs(spark, tables_dir))


# Share of all valid records from which a transfer id counts as a heavy hitter.
HEAVY_SHARE = 0.01


def heavy_hitter_transfers(logs: Logs, share: float = HEAVY_SHARE) -> DataFrame:
    """Transfer ids carrying at least ``share`` of all valid records.

    Counts are exact: a grouped count combines map-side, so each task ships one row per
    transfer it saw and the hot key costs no more than any other; exact counts satisfy
    any approximation bound.
    """
    counts = attach_one_row(_record_counts(logs), _total_valid(logs))
    return (counts.where(F.col("records") >= F.lit(share) * F.col("_n"))
            .select("transfer_id", F.col("records").cast("double").alias("records_approx"),
                    (F.col("records") / F.col("_n")).alias("share_approx")))


def heavy_hitter_transfers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_transfers(load_logs(spark, tables_dir))


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def distinct_transfers_hourly(logs: Logs, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC hour: valid records, and an estimate of distinct transfers (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    return _valid_records(logs).groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("transfer_id", rsd).cast("double").alias("transfers_approx"))


def distinct_transfers_hourly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_transfers_hourly(load_logs(spark, tables_dir))


# Candidates and verdicts -------------------------------------------------------------

def latest_candidate(logs: Logs) -> DataFrame:
    """Per topic and transfer, the candidate of the transfer's last valid record."""
    order = F.struct("offset", "partition")
    both = (logs.verdicts.select(F.lit("verdicts").alias("source"), "transfer_id", "partition", "offset", "candidate")
            .unionByName(logs.actions.select(F.lit("actions").alias("source"), "transfer_id", "partition",
                                             "offset", "candidate")))
    agg = both.groupBy("source", "transfer_id").agg(
        F.max_by(F.struct("partition", "offset", "candidate"), order).alias("_l"))
    return agg.select("source", "transfer_id", F.col("_l.partition").alias("partition"),
                      F.col("_l.offset").alias("seq"), F.col("_l.candidate").alias("candidate"))


def latest_candidate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_candidate(load_logs(spark, tables_dir))


def undeclared_rule_verdicts(logs: Logs) -> DataFrame:
    """Valid verdicts for a rule their own candidate does not declare."""
    rows = verdict_rows(logs.verdicts)
    return (rows.where(~F.array_contains("declared_rule_ids", F.col("rule_id")))
            .select("partition", "offset", "transfer_id", "rule_id", "matched", "declared_rule_ids"))


def undeclared_rule_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undeclared_rule_verdicts(load_logs(spark, tables_dir))


def rule_action_drift(logs: Logs) -> DataFrame:
    """Valid verdicts whose rule carries other actions than the candidate's copy of it."""
    d = logs.verdicts.select(
        "partition", "offset", "transfer_id", F.col("rule.id").alias("rule_id"), "matched",
        F.transform("rule.actions", lambda a: a["id"]).alias("verdict_action_ids"),
        F.filter("candidate.rules", lambda r: r["id"] == F.col("rule.id")).alias("_same"))
    d = d.where(F.size("_same") > 0).withColumn(
        "declared_action_ids", F.transform(F.col("_same")[0]["actions"], lambda a: a["id"]))
    differs = ~F.coalesce(F.col("verdict_action_ids") == F.col("declared_action_ids"), F.lit(False))
    return d.where(differs).select("partition", "offset", "transfer_id", "rule_id", "matched",
                                   "verdict_action_ids", "declared_action_ids")


def rule_action_drift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_action_drift(load_logs(spark, tables_dir))


def candidate_versions(logs: Logs, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """Transfers whose candidate changes between verdicts: one row per run of equal
    candidates in arrival order (a candidate returning to an earlier form is a new run)."""
    # Candidates are long: digests are compared in their place, and only those that are reported are looked up.
    form = F.unhex(F.sha2(F.to_json("candidate", {"ignoreNullFields": "false"}), 256)).alias("form")
    rows = logs.verdicts.select("transfer_id", "partition", "offset", form)
    chunk = offset_chunk("offset", chunk_width)
    prev = running_scan(rows, "transfer_id", ["offset", "partition"], chunk,
                        maxes={"_prev": F.struct("offset", "partition", "form")}, inclusive=False)
    starts = keep(prev.select(*rows.columns, (~F.col("_prev.form").eqNullSafe(F.col("form"))).cast("bigint").alias("_new")))
    numbered = running_scan(starts, "transfer_id", ["offset", "partition"], chunk,
                            sums={"version": F.col("_new")})
    runs = numbered.groupBy("transfer_id", "version").agg(
        F.min(F.struct("offset", "partition", "form")).alias("_first"), F.count(F.lit(1)).alias("verdicts"))
    many = runs.groupBy("transfer_id").agg(F.max("version").alias("_n")).where(F.col("_n") >= 2)
    reported = keep(runs.join(many, "transfer_id"))
    forms = (logs.verdicts.select(form, rule_ids(F.col("candidate.rules")).alias("rule_ids"))
             .join(reported.select(F.col("_first.form").alias("form")), "form", "left_semi").dropDuplicates(["form"]))
    return (reported.withColumn("form", F.col("_first.form")).join(forms, "form")
            .select("transfer_id", F.col("version").cast("int").alias("version"),
                    F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_seq"),
                    "verdicts", "rule_ids"))


def candidate_versions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidate_versions(load_logs(spark, tables_dir))


def overshoot_transfers(logs: Logs) -> DataFrame:
    """Transfers with more verdicts than their last candidate declares."""
    rows = verdict_rows(logs.verdicts)
    agg = rows.groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("verdict_count"),
        F.max_by("declared_count", F.struct("offset", "partition")).alias("declared_count"),
        F.countDistinct("rule_id").alias("distinct_rule_ids"))
    fired = complete_rules(logs.verdicts).select("transfer_id").distinct().withColumn("fired", F.lit(True))
    return (agg.where(F.col("verdict_count") > F.col("declared_count"))
            .join(fired, "transfer_id", "left")
            .select("transfer_id", "declared_count", "verdict_count", "distinct_rule_ids",
                    F.coalesce("fired", F.lit(False)).alias("fired")))


def overshoot_transfers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overshoot_transfers(load_logs(spark, tables_dir))


def early_gate_transfers(logs: Logs) -> DataFrame:
    """Gate firings while a declared rule still had no verdict."""
    rules = complete_rules(logs.verdicts)
    seen = F.transform("verdicts", lambda v: v["rule_id"])
    missing = F.array_except("declared_rule_ids", seen)
    covered = F.size(F.array_intersect(F.array_distinct("declared_rule_ids"), seen))
    return (rules.where(F.size(missing) > 0)
            .select("transfer_id", "partition", "seq", missing.alias("missing_rule_ids"),
                    (F.col("verdict_count") - covered).cast("bigint").alias("extra_verdicts")))


def early_gate_transfers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_gate_transfers(load_logs(spark, tables_dir))


def rule_match_rates(logs: Logs) -> DataFrame:
    """Per rule id: verdicts, matched verdicts, transfers, match rate."""
    rows = verdict_rows(logs.verdicts)
    agg = rows.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("verdicts"), F.sum(F.col("matched").cast("bigint")).alias("matched"),
        F.countDistinct("transfer_id").alias("transfers"))
    return agg.withColumn("match_rate", F.col("matched") / F.col("verdicts"))


def rule_match_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_match_rates(load_logs(spark, tables_dir))


# Actions -----------------------------------------------------------------------------

def action_status_mix(logs: Logs) -> DataFrame:
    """Valid action results per action id and status, with their share of the id's results."""
    agg = logs.actions.groupBy("action_id", "status").agg(
        F.count(F.lit(1)).alias("results"), F.countDistinct("transfer_id").alias("transfers"))
    per_id = logs.actions.groupBy("action_id").agg(F.count(F.lit(1)).alias("_all"))
    cond = agg["action_id"].eqNullSafe(per_id["action_id"])
    return agg.join(per_id, cond).select(agg["action_id"], "status", "results", "transfers",
                                         (F.col("results") / F.col("_all")).alias("share"))


def action_status_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return action_status_mix(load_logs(spark, tables_dir))


def retry_outcomes(logs: Logs) -> DataFrame:
    """Per retried (transfer, action id): retries, results and the last status."""
    agg = logs.actions.groupBy("transfer_id", "action_id").agg(
        F.sum((F.col("status") == "RETRY").cast("bigint")).alias("retries"),
        F.count(F.lit(1)).alias("results"),
        F.max_by("status", F.struct("offset", "partition")).alias("final_status"))
    return agg.where(F.col("retries") > 0)


def retry_outcomes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retry_outcomes(load_logs(spark, tables_dir))


def unrequired_action_results(logs: Logs) -> DataFrame:
    """Valid action results for actions no matched verdict of the transfer requires."""
    required = (verdict_rows(logs.verdicts).where("matched")
                .select("transfer_id", F.explode("action_ids").alias("action_id")).distinct())
    a = logs.actions.select("partition", "offset", "transfer_id", "action_id",
                            F.col("rule.id").alias("rule_id"), "status")
    cond = (a["transfer_id"] == required["transfer_id"]) & a["action_id"].eqNullSafe(required["action_id"])
    return a.join(required, cond, "left_anti")


def unrequired_action_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unrequired_action_results(load_logs(spark, tables_dir))


def transfer_timeline(logs: Logs, chunk_seconds: int = 60) -> DataFrame:
    """Each transfer's verdicts and action results merged into one numbered timeline by
    event time (action results first on equal times, then offset, then partition)."""
    v = logs.verdicts.select(F.lit("verdict").alias("side"), F.lit(1).alias("_rank"), "partition", "offset",
                             "transfer_id", "ts", F.col("rule.id").alias("rule_id"), "matched",
                             F.lit(None).cast("string").alias("action_id"), F.lit(None).cast("string").alias("status"))
    a = logs.actions.select(F.lit("action").alias("side"), F.lit(0).alias("_rank"), "partition", "offset",
                            "transfer_id", "ts", F.col("rule.id").alias("rule_id"),
                            F.lit(None).cast("boolean").alias("matched"), "action_id", "status")
    numbered = running_scan(v.unionByName(a), "transfer_id", ["ts", "_rank", "offset", "partition"],
                            time_chunk(F.col("ts"), chunk_seconds), sums={"step": F.lit(1).cast("bigint")})
    return numbered.select("side", "partition", "offset", "transfer_id", "step", "ts", "rule_id", "matched",
                           "action_id", "status")


def transfer_timeline_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfer_timeline(load_logs(spark, tables_dir))


# Reference SQL (DuckDB), used by tests as an independent oracle.
_RAW = "(SELECT * FROM verdict_log UNION ALL SELECT * FROM action_log)"
_VALID = ("(SELECT 'verdicts' AS source, topic, \"partition\", \"offset\", \"timestamp\", record_key, transfer_id "
          "FROM verdicts UNION ALL SELECT 'actions', topic, \"partition\", \"offset\", \"timestamp\", record_key, "
          "transfer_id FROM actions)")

TOPIC_OFFSET_RANGES_SQL = f"""
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM {_RAW} GROUP BY topic, "partition"
"""

LATE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp" AS ts, max_before,
       (epoch_us(max_before) - epoch_us("timestamp")) // 1000000 AS lag_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM {_RAW})
WHERE "timestamp" < max_before - INTERVAL 24 HOUR
"""

REDELIVERED_RECORDS_SQL = f"""
SELECT topic, arg_min("partition", {{'o': "offset", 'p': "partition"}}) AS first_partition,
       min("offset") AS first_offset, count(*) AS copies
FROM {_RAW} GROUP BY topic, key, value, "timestamp" HAVING count(*) >= 2
"""

DEDUPE_REDELIVERIES_SQL = f"""
SELECT key, value, topic, arg_min("partition", {{'o': "offset", 'p': "partition"}}) AS "partition",
       min("offset") AS "offset", "timestamp",
       arg_min(timestampType, {{'o': "offset", 'p': "partition"}}) AS timestampType
FROM {_RAW} GROUP BY topic, key, value, "timestamp"
"""

KEY_MISMATCHES_SQL = compose_checked_sql("", f"""
SELECT topic, "partition", "offset", record_key, transfer_id FROM {_VALID}
WHERE record_key IS NULL OR record_key <> transfer_id""")

UNDEFINED_TRANSFER_RECORDS_SQL = compose_checked_sql("", f"""
SELECT topic, record_key, count(*) AS records, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM {_VALID} WHERE transfer_id = 'undefined' GROUP BY topic, record_key""")

REJECT_REASON_COUNTS_SQL = compose_checked_sql("", """
SELECT c.topic, c.reason, count(*) AS records, count(*) / any_value(t.n) AS share
FROM (SELECT topic, reason FROM vchk WHERE reason IS NOT NULL UNION ALL
      SELECT topic, reason FROM achk WHERE reason IS NOT NULL) c
JOIN (SELECT topic, count(*) AS n FROM (SELECT topic FROM verdict_log UNION ALL SELECT topic FROM action_log)
      GROUP BY topic) t ON t.topic = c.topic
GROUP BY c.topic, c.reason""")

RULE_MATCH_RATES_SQL = compose_checked_sql("", """
SELECT rule_id, count(*) AS verdicts, sum(CASE WHEN matched THEN 1 ELSE 0 END) AS matched,
       count(DISTINCT transfer_id) AS transfers, sum(CASE WHEN matched THEN 1 ELSE 0 END) / count(*) AS match_rate
FROM verdicts GROUP BY rule_id""")

ACTION_STATUS_MIX_SQL = compose_checked_sql("", """
SELECT action_id, status, count(*) AS results, count(DISTINCT transfer_id) AS transfers,
       count(*) / sum(count(*)) OVER (PARTITION BY action_id) AS share
FROM actions GROUP BY action_id, status""")

RETRY_OUTCOMES_SQL = compose_checked_sql("", """
SELECT transfer_id, action_id, sum(CASE WHEN status = 'RETRY' THEN 1 ELSE 0 END) AS retries, count(*) AS results,
       arg_max(status, {'o': "offset", 'p': "partition"}) AS final_status
FROM actions GROUP BY transfer_id, action_id HAVING sum(CASE WHEN status = 'RETRY' THEN 1 ELSE 0 END) > 0""")

HOT_TRANSFER_KEYS_SQL = compose_checked_sql("", f"""
SELECT CAST(row_number() OVER (ORDER BY records DESC, transfer_id) AS INTEGER) AS rank, transfer_id, records,
       verdicts, actions, records / (SELECT count(*) FROM {_VALID}) AS share
FROM (SELECT transfer_id, count(*) AS records, count(*) FILTER (WHERE source = 'verdicts') AS verdicts,
             count(*) FILTER (WHERE source = 'actions') AS actions FROM {_VALID} GROUP BY transfer_id)
ORDER BY records DESC, transfer_id LIMIT 10""")

UNDECLARED_RULE_VERDICTS_SQL = compose_checked_sql("", """
SELECT "partition", "offset", transfer_id, rule_id, matched, declared_rule_ids FROM verdicts
WHERE NOT list_contains(declared_rule_ids, rule_id)""")

UNREQUIRED_ACTION_RESULTS_SQL = compose_checked_sql("", """
SELECT a."partition", a."offset", a.transfer_id, a.action_id, a.rule_id, a.status FROM actions a
WHERE NOT EXISTS (SELECT 1 FROM (SELECT transfer_id, unnest(action_ids) AS action_id FROM verdicts WHERE matched) r
                  WHERE r.transfer_id = a.transfer_id AND r.action_id IS NOT DISTINCT FROM a.action_id)""")

TRANSFER_TIMELINE_SQL = compose_checked_sql("", """
SELECT side, "partition", "offset", transfer_id,
       row_number() OVER (PARTITION BY transfer_id ORDER BY "timestamp", rnk, "offset", "partition") AS step,
       "timestamp" AS ts, rule_id, matched, action_id, status
FROM (SELECT 'verdict' AS side, 1 AS rnk, "partition", "offset", transfer_id, "timestamp", rule_id, matched,
             NULL::VARCHAR AS action_id, NULL::VARCHAR AS status FROM verdicts
      UNION ALL
      SELECT 'action', 0, "partition", "offset", transfer_id, "timestamp", rule_id, NULL::BOOLEAN, action_id, status
      FROM actions)""")

"""Rule stage: collect verdicts per transfer and gate on their count.

A transfer's rule aggregate after each verdict holds every verdict so far (repeats,
unmatched verdicts and undeclared rules included) and the candidate of that latest
verdict. The gate passes when the count equals the number of rules that candidate
declares, and never for a candidate without rules. The test is applied to every
version, so a transfer that overshoots later still fired at the right moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import arrival_order, required_actions
from quorum.operators import gather_prefixes, offset_chunk, ordered_list, running_scan
from quorum.plans.inputs import load_logs, verdict_rows
from quorum.session import keep
from quorum.sources.decode import compose_checked_sql

# Offsets per scan chunk: bounds the rows of one transfer that a single task scans.
OFFSET_CHUNK = 1 << 20


def rule_versions(verdicts: DataFrame, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """One row per verdict with the running counts of its transfer's aggregate."""
    return flat_rule_versions(verdict_rows(verdicts), chunk_width)


def flat_rule_versions(rows: DataFrame, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """The same over verdicts that are already flattened, as :func:`verdict_rows` returns them."""
    return running_scan(
        rows, "transfer_id", arrival_order(), offset_chunk("offset", chunk_width),
        sums={"verdict_count": F.lit(1).cast("bigint"),
              "matched_count": F.col("matched").cast("bigint")},
        maxes={"ts_max": F.col("ts")})


def rule_changelog(verdicts: DataFrame, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """Every successive version of each transfer's rule aggregate, with the gate's counts."""
    v = rule_versions(verdicts, chunk_width)
    return v.select("transfer_id", "partition", F.col("offset").alias("seq"),
                    F.col("ts_max").alias("ts"), "verdict_count", "declared_count", "matched_count")


def gate_passes(count, declared):
    """The rule gate: the count equals the declared rule count, which is positive."""
    return (count == declared) & (declared > 0)


def complete_rules(verdicts: DataFrame, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """The rule stage: the aggregate after each verdict at which the gate passes.

    The verdict list of a firing is the first ``verdict_count`` verdicts of the transfer,
    a count bounded by the rules one record declares, so the lists are gathered by
    position instead of being carried along a window over the whole transfer.
    """
    return fire_rules(rule_versions(verdicts, chunk_width))


def fire_rules(versions: DataFrame) -> DataFrame:
    """The rule stage over the versions of each transfer's aggregate."""
    # Read twice (firings and list entries): kept once rather than scanned twice.
    versions = keep(versions)
    fired = (versions.where(gate_passes(F.col("verdict_count"), F.col("declared_count")))
             .select("transfer_id", "partition", F.col("offset").alias("seq"),
                     F.col("ts_max").alias("ts"), "verdict_count", "declared_rule_ids"))
    entries = versions.select(
        "transfer_id", F.col("verdict_count").alias("pos"),
        F.struct("rule_id", "matched", "action_ids").alias("entry"))
    out = gather_prefixes(fired, ["transfer_id", "partition", "seq"], "transfer_id",
                          "verdict_count", entries, "pos", "entry", "verdicts")
    return out.select("transfer_id", "partition", "seq", "ts", "verdict_count",
                      "declared_rule_ids", "verdicts",
                      required_actions(F.col("verdicts")).alias("required_action_ids"))


def collect_rule_results(verdicts: DataFrame, ids_only: bool = False) -> DataFrame:
    """The final rule aggregate of every transfer: all verdicts in arrival order.

    With ``ids_only`` the list holds just their rule ids, as ``ids``, and takes far less memory for a transfer with many.
    """
    rows = verdict_rows(verdicts)
    order = F.struct("offset", "partition")
    if ids_only:
        ids = rows.groupBy("transfer_id").agg(F.count(F.lit(1)).alias("verdict_count"), ordered_list(F.col("rule_id"), order).alias("ids"),
                                              F.max(order).alias("_last"), F.max("ts").alias("ts"))
        return ids.select("transfer_id", "verdict_count", "ids", F.col("_last.partition").alias("last_partition"),
                          F.col("_last.offset").alias("last_seq"), "ts")
    agg = rows.groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("verdict_count"),
        ordered_list(F.struct("rule_id", "matched", "action_ids"), order).alias("verdicts"),
        F.max_by("declared_rule_ids", order).alias("declared_rule_ids"),
        F.max(order).alias("_last"),
        F.max("ts").alias("ts"))
    return agg.select("transfer_id", "verdict_count", "verdicts", "declared_rule_ids",
                      required_actions(F.col("verdicts")).alias("required_action_ids"),
                      F.col("_last.partition").alias("last_partition"),
                      F.col("_last.offset").alias("last_seq"), "ts")


# Flush interval of the collapsed changelog: one second, like a one-second commit interval.
FLUSH_SECONDS = 1


def coalesce_changelog(verdicts: DataFrame, interval_seconds: float = FLUSH_SECONDS,
                       chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """The rule changelog collapsed to the last version per transfer per interval (aligned
    to the Unix epoch), as a periodic cache flush would emit it, and whether that collapsed
    version passes the gate. A count that jumps past the declared number inside one
    interval never fires here."""
    return last_of_intervals(rule_changelog(verdicts, chunk_width), interval_seconds)


def last_of_intervals(log: DataFrame, interval_seconds: float = FLUSH_SECONDS) -> DataFrame:
    """The last version of each transfer and interval among rows of the rule changelog."""
    width = int(interval_seconds * 1_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(width)).cast("bigint") * F.lit(width))
    last = log.groupBy("transfer_id", start.alias("window_start")).agg(
        F.max_by(F.struct("partition", "seq", "verdict_count", "declared_count"),
                 F.struct("seq", "partition")).alias("_v"))
    return last.select("transfer_id", "window_start", "_v.partition", "_v.seq", "_v.verdict_count",
                       "_v.declared_count",
                       gate_passes(F.col("_v.verdict_count"), F.col("_v.declared_count")).alias("fires"))


def coalesce_changelog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collapsed rule changelog (one-second intervals), from the exported verdict topic."""
    return coalesce_changelog(load_logs(spark, tables_dir).verdicts)


def rule_changelog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each transfer's rule aggregate, from the exported verdict topic."""
    return rule_changelog(load_logs(spark, tables_dir).verdicts)


def complete_rules_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule stage over the exported verdict topic."""
    return complete_rules(load_logs(spark, tables_dir).verdicts)


def collect_rule_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final rule aggregate of every transfer, from the exported verdict topic."""
    return collect_rule_results(load_logs(spark, tables_dir).verdicts)


# Reference SQL (DuckDB), used by tests as an independent oracle. Positions and running
# timestamps come from window functions over the valid verdicts; a firing's list is the
# verdicts at positions 1..n of its transfer.
VERDICT_POSITIONS_CTE = """
, vpos AS (
  SELECT *, row_number() OVER w AS n, max("timestamp") OVER w AS run_ts,
         sum(CASE WHEN matched THEN 1 ELSE 0 END) OVER w AS matched_so_far
  FROM verdicts
  WINDOW w AS (PARTITION BY transfer_id ORDER BY "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

COMPLETE_RULES_CTE = VERDICT_POSITIONS_CTE + """
, fired AS (SELECT * FROM vpos WHERE n = len(declared_rule_ids) AND n > 0)
, complete_rules AS (
  SELECT f.transfer_id, f."partition", f."offset" AS seq, any_value(f.run_ts) AS ts, any_value(f.n) AS verdict_count,
         any_value(f.declared_rule_ids) AS declared_rule_ids,
         list({'rule_id': p.rule_id, 'matched': p.matched, 'action_ids': p.action_ids} ORDER BY p.n) AS verdicts,
         flatten(list(CASE WHEN p.matched THEN p.action_ids ELSE [] END ORDER BY p.n)) AS required_action_ids
  FROM fired f JOIN vpos p ON p.transfer_id = f.transfer_id AND p.n <= f.n
  GROUP BY f.transfer_id, f."partition", f."offset")
"""




# The rule stage: every firing with its verdicts and required action ids.
COMPLETE_RULES_SQL = compose_checked_sql(COMPLETE_RULES_CTE, "SELECT * FROM complete_rules")

# Every version of each transfer's rule aggregate with the gate's counts.
RULE_CHANGELOG_SQL = compose_checked_sql(VERDICT_POSITIONS_CTE, """
SELECT transfer_id, "partition", "offset" AS seq, run_ts AS ts, n AS verdict_count,
       len(declared_rule_ids) AS declared_count, matched_so_far AS matched_count FROM vpos""")

# The final rule aggregate of every transfer.
COLLECT_RULE_RESULTS_SQL = compose_checked_sql("", """
SELECT transfer_id, count(*) AS verdict_count,
       list({'rule_id': rule_id, 'matched': matched, 'action_ids': action_ids} ORDER BY "offset", "partition") AS verdicts,
       arg_max(declared_rule_ids, {'o': "offset", 'p': "partition"}) AS declared_rule_ids,
       flatten(list(CASE WHEN matched THEN action_ids ELSE [] END ORDER BY "offset", "partition")) AS required_action_ids,
       arg_max("partition", {'o': "offset", 'p': "partition"}) AS last_partition, max("offset") AS last_seq,
       max("timestamp") AS ts
FROM verdicts GROUP BY transfer_id""")

# The changelog collapsed to the last version per transfer per one-second interval.
COALESCE_CHANGELOG_SQL = compose_checked_sql(VERDICT_POSITIONS_CTE, """
SELECT transfer_id, make_timestamp(CAST(floor(epoch_us(run_ts) / 1000000) AS BIGINT) * 1000000) AS window_start,
       arg_max("partition", {'o': "offset", 'p': "partition"}) AS "partition",
       max("offset") AS seq,
       arg_max(n, {'o': "offset", 'p': "partition"}) AS verdict_count,
       arg_max(len(declared_rule_ids), {'o': "offset", 'p': "partition"}) AS declared_count,
       arg_max(n = len(declared_rule_ids) AND n > 0, {'o': "offset", 'p': "partition"}) AS fires
FROM vpos GROUP BY ALL""")

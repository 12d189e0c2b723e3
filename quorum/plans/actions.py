"""Action stage: collect action results per transfer and judge each rule aggregate.

Coverage is decided without materialising lists per pair. For each (transfer, action
id) we know the position at which the id was first reported; a prefix of ``L`` results
covers a rule aggregate iff every required id was first reported at a position <= L.
Positions come from the skew-safe running scan, so a hot transfer never lands in a
single task.

As-of rule: a rule aggregate R sees the transfer's results in arrival order up to, not
including, the first whose running greatest timestamp exceeds R's ts (results tied with
R's ts come first). Because the running greatest timestamp never decreases, that prefix
is "every result whose running timestamp is <= R.ts", found by one more running scan
over the union of both sides ordered by (time, side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.functions import arrival_order, covered_at, covered_count_at, reported_actions
from quorum.operators import band_join, gather_prefixes, offset_chunk, ordered_list, running_scan, time_chunk
from quorum.plans.inputs import action_rows, load_logs
from quorum.plans.rules import COMPLETE_RULES_CTE, OFFSET_CHUNK, complete_rules
from quorum.session import keep
from quorum.sources.decode import compose_checked_sql

# Width of the event-time chunks used by the as-of scan: small enough that a transfer
# holding a third of a week-long log still spreads over ten thousand chunks.
TIME_CHUNK_SECONDS = 60
# Window of the interval join: two hours either way, both ends included.
WITHIN_SECONDS = 2 * 3600

RULE_KEY = ["transfer_id", "rule_partition", "rule_seq"]


def _first_flags(rows: DataFrame) -> DataFrame:
    """Mark each result that is the first of its (transfer, action id); null ids are one id."""
    firsts = (rows.groupBy("transfer_id", "action_id")
              .agg(F.min(F.struct("offset", "partition")).alias("_f"))
              .select(F.col("transfer_id").alias("_t"), F.col("action_id").alias("_a"),
                      F.col("_f.offset").alias("_fo"), F.col("_f.partition").alias("_fp")))
    cond = ((rows["transfer_id"] == firsts["_t"]) & rows["action_id"].eqNullSafe(firsts["_a"])
            & (rows["offset"] == firsts["_fo"]) & (rows["partition"] == firsts["_fp"]))
    return (rows.join(firsts, cond, "left")
            .select(*rows.columns, F.col("_fo").isNotNull().cast("bigint").alias("is_first")))


def action_versions(actions: DataFrame, chunk_width: int = OFFSET_CHUNK,
                    with_distinct: bool = False) -> DataFrame:
    """One row per action result with its transfer's running position and timestamp.

    ``result_count`` is the 1-based position in arrival order (the version's size);
    ``ts_max`` the greatest timestamp so far; with ``with_distinct`` also the number of
    distinct action ids so far.
    """
    rows = action_rows(actions)
    sums: dict[str, Column] = {"result_count": F.lit(1).cast("bigint")}
    if with_distinct:
        rows = _first_flags(rows)
        sums["distinct_action_ids"] = F.col("is_first")
    out = running_scan(rows, "transfer_id", arrival_order(), offset_chunk("offset", chunk_width),
                       sums=sums, maxes={"ts_max": F.col("ts")})
    return out.drop("is_first") if with_distinct else out


def action_changelog(actions: DataFrame, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """Every successive version of each transfer's action aggregate."""
    v = action_versions(actions, chunk_width, with_distinct=True)
    return v.select("transfer_id", "partition", F.col("offset").alias("seq"),
                    F.col("ts_max").alias("ts"), "result_count", "distinct_action_ids")


def collect_action_results(actions: DataFrame, ids_only: bool = False) -> DataFrame:
    """The final action aggregate of every transfer: all results in arrival order.

    With ``ids_only`` the list holds just their action ids, as ``ids``, and takes far less memory for a transfer with many.
    """
    order = F.struct("offset", "partition")
    if ids_only:
        ids = actions.groupBy("transfer_id").agg(F.count(F.lit(1)).alias("result_count"), ordered_list(F.col("action_id"), order).alias("ids"),
                                                 F.max(order).alias("_last"), F.max("ts").alias("ts"))
        return ids.select("transfer_id", "result_count", "ids", F.col("_last.partition").alias("last_partition"),
                          F.col("_last.offset").alias("last_seq"), "ts")
    agg = actions.groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("result_count"),
        ordered_list(F.struct("action_id", F.col("rule.id").alias("rule_id"), "status"), order)
        .alias("action_results"),
        F.max_by(F.transform("candidate.rules", lambda r: r["id"]), order).alias("declared_rule_ids"),
        F.max(order).alias("_last"),
        F.max("ts").alias("ts"))
    return agg.select("transfer_id", "result_count", "action_results",
                      reported_actions(F.col("action_results")).alias("reported_action_ids"),
                      "declared_rule_ids", F.col("_last.partition").alias("last_partition"),
                      F.col("_last.offset").alias("last_seq"), "ts")


def first_positions(versions: DataFrame) -> DataFrame:
    """Position at which each (transfer, action id) was first reported."""
    return versions.groupBy("transfer_id", "action_id").agg(F.min("result_count").alias("first_pos"))


def rule_aggregates(complete_rules_rows: DataFrame) -> DataFrame:
    """complete_rules rows renamed for the action stage."""
    return complete_rules_rows.select(
        "transfer_id", F.col("partition").alias("rule_partition"), F.col("seq").alias("rule_seq"),
        F.col("ts").alias("rule_ts"), "required_action_ids")


def with_required_positions(rules: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``req_first_pos``: for each required entry (repeats kept), the position of its
    first report, null if never reported; and ``need``, the number of entries."""
    entries = rules.select(*RULE_KEY, F.posexplode_outer("required_action_ids").alias("_i", "_aid"))
    cond = (entries["transfer_id"] == firsts["transfer_id"]) & entries["_aid"].eqNullSafe(firsts["action_id"])
    met = entries.join(firsts, cond, "left").select(
        *[entries[c] for c in RULE_KEY], "_i", "first_pos")
    per_rule = met.groupBy(*RULE_KEY).agg(
        F.array_sort(F.collect_list(F.when(F.col("_i").isNotNull(), F.struct("_i", "first_pos"))))
        .alias("_fp"))
    per_rule = per_rule.select(*RULE_KEY, F.transform("_fp", lambda x: x["first_pos"]).alias("req_first_pos"))
    return (rules.join(per_rule, RULE_KEY, "left")
            .withColumn("need", F.size("required_action_ids").cast("bigint")))


_LAST_TYPE = T.StructType([
    T.StructField("pos", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("distinct", T.LongType())])


def asof_prefixes(rules: DataFrame, versions: DataFrame,
                  chunk_seconds: int = TIME_CHUNK_SECONDS) -> DataFrame:
    """For each rule aggregate, the as-of prefix of its transfer's action results.

    Adds ``prefix_len`` (0 if empty) and ``prefix_last`` (position, partition, offset,
    greatest timestamp and distinct-id count of the prefix's last result, or null).
    """
    distinct = F.col("distinct_action_ids") if "distinct_action_ids" in versions.columns else F.lit(None)
    a = versions.select(
        "transfer_id", F.col("ts_max").alias("_t"), F.lit(0).alias("_side"),
        F.col("offset").alias("_o1"), F.col("partition").cast("bigint").alias("_o2"),
        F.struct(F.col("result_count").alias("pos"), "partition", "offset", F.col("ts_max").alias("ts"),
                 distinct.cast("bigint").alias("distinct")).alias("_last"),
        F.lit(None).cast("int").alias("rule_partition"), F.lit(None).cast("bigint").alias("rule_seq"))
    r = rules.select(
        "transfer_id", F.col("rule_ts").alias("_t"), F.lit(1).alias("_side"),
        F.col("rule_seq").alias("_o1"), F.col("rule_partition").cast("bigint").alias("_o2"),
        F.lit(None).cast(_LAST_TYPE).alias("_last"), "rule_partition", "rule_seq")
    scanned = running_scan(a.unionByName(r), "transfer_id", ["_t", "_side", "_o1", "_o2"],
                           time_chunk(F.col("_t"), chunk_seconds), maxes={"prefix_last": F.col("_last")})
    found = scanned.where(F.col("_side") == 1).select(*RULE_KEY, "prefix_last")
    return (rules.join(found, RULE_KEY, "left")
            .withColumn("prefix_len", F.coalesce(F.col("prefix_last.pos"), F.lit(0).cast("bigint"))))


class ActionStage:
    """The pieces of the action stage one job shares between its branches: the action
    versions, first-report positions and rule aggregates with their required positions.

    Versions and rule aggregates are persisted (memory, then disk) because several
    branches read them; a lost block is recomputed from lineage.
    """

    def __init__(self, complete_rules_rows: DataFrame, actions: DataFrame, chunk_width: int = OFFSET_CHUNK,
                 chunk_seconds: int = TIME_CHUNK_SECONDS, with_distinct: bool = False):
        self.chunk_seconds = chunk_seconds
        self.versions = keep(action_versions(actions, chunk_width, with_distinct=with_distinct))
        self.firsts = first_positions(self.versions)
        self.rules = keep(with_required_positions(rule_aggregates(complete_rules_rows), self.firsts))

    def judged(self) -> DataFrame:
        """Rule aggregates with their as-of prefix, coverage and covered-entry count."""
        judged = asof_prefixes(self.rules, self.versions, self.chunk_seconds)
        return judged.select(
            "*", covered_at(F.col("req_first_pos"), F.col("prefix_len")).alias("covered"),
            covered_count_at(F.col("req_first_pos"), F.col("prefix_len")).alias("have"))

    def entries(self) -> DataFrame:
        return self.versions.select("transfer_id", F.col("result_count").alias("pos"),
                                    F.struct("action_id", "rule_id", "status").alias("entry"))

    def window_pairs(self, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
        """Each action version paired with every rule aggregate within the window, or alone;
        with ``covered`` (false without a partner), ``have`` and ``need`` per pair."""
        left = self.versions.select("transfer_id", F.col("partition").alias("action_partition"),
                                    F.col("offset").alias("action_seq"), F.col("ts_max").alias("action_ts"),
                                    "result_count")
        right = self.rules.select("transfer_id", "rule_partition", "rule_seq", "rule_ts", "req_first_pos", "need")
        pairs = band_join(left, right, "transfer_id", "action_ts", "rule_ts", within_seconds, how="left")
        paired = F.col("rule_seq").isNotNull()
        return pairs.select(
            "transfer_id", "action_partition", "action_seq", "action_ts", "result_count",
            "rule_partition", "rule_seq", "rule_ts",
            (paired & F.coalesce(covered_at(F.col("req_first_pos"), F.col("result_count")), F.lit(False)))
            .alias("covered"),
            F.when(paired, covered_count_at(F.col("req_first_pos"), F.col("result_count")))
            .otherwise(F.lit(0).cast("bigint")).alias("have"),
            F.when(paired, F.col("need")).otherwise(F.lit(0).cast("bigint")).alias("need"))

    def covering_versions(self, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
        """``transfer_id`` and ``pos`` of the action versions that cover a rule aggregate within the window.

        Greatest timestamps never decrease along a transfer's versions, so a rule aggregate accepts one
        unbroken run of them: from its window's start, or the version that first covers it if that is
        later, to its window's end. One running maximum of these ends finds every version inside a
        run, without pairing versions with rule aggregates.
        """
        window = F.expr(f"INTERVAL {within_seconds} SECONDS")
        reached = self.rules.where(F.forall("req_first_pos", lambda f: f.isNotNull())).select(
            "transfer_id", F.coalesce(F.array_max("req_first_pos"), F.lit(0)).cast("bigint").alias("_cov"),
            (F.col("rule_ts") - window).alias("_from"), (F.col("rule_ts") + window).alias("_until"))
        at = self.versions.select("transfer_id", F.col("result_count").alias("_cov"), F.col("ts_max").alias("_cov_ts"))
        opened = reached.join(at, ["transfer_id", "_cov"], "left").select(
            "transfer_id", F.greatest(F.struct(F.col("_from").alias("t"), F.lit(0).cast("bigint").alias("pos")),
                                      F.when(F.col("_cov_ts").isNotNull(), F.struct(F.col("_cov_ts").alias("t"), F.col("_cov").alias("pos"))))
            .alias("_at"), "_until").select("transfer_id", "_at.t", "_at.pos", F.lit(0).alias("_side"), "_until")
        versions = self.versions.select("transfer_id", F.col("ts_max").alias("t"), F.col("result_count").alias("pos"),
                                        F.lit(1).alias("_side"), F.lit(None).cast("timestamp").alias("_until"))
        scanned = running_scan(opened.unionByName(versions), "transfer_id", ["t", "pos", "_side"],
                               time_chunk(F.col("t"), self.chunk_seconds), maxes={"_open": F.col("_until")})
        return scanned.where("_side = 1 AND _open >= t").select("transfer_id", "pos")


def judged_rule_aggregates(complete_rules_rows: DataFrame, actions: DataFrame,
                           chunk_width: int = OFFSET_CHUNK, chunk_seconds: int = TIME_CHUNK_SECONDS,
                           with_distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rule aggregates with their as-of prefix and coverage, action versions)."""
    stage = ActionStage(complete_rules_rows, actions, chunk_width, chunk_seconds, with_distinct)
    return stage.judged(), stage.versions


def join_actions_asof(complete_rules_rows: DataFrame, actions: DataFrame, **kw) -> DataFrame:
    """Each rule aggregate paired with its transfer's action aggregate as it stood then."""
    judged, _ = judged_rule_aggregates(complete_rules_rows, actions, **kw)
    return judged.select(
        *RULE_KEY, "rule_ts",
        F.col("prefix_last.pos").alias("result_count"),
        F.col("prefix_last.partition").alias("last_action_partition"),
        F.col("prefix_last.offset").alias("last_action_seq"),
        F.col("prefix_last.ts").alias("action_ts"), "covered")


def complete_actions(complete_rules_rows: DataFrame, actions: DataFrame, exact: bool = False,
                     **kw) -> DataFrame:
    """The action stage: each rule aggregate whose as-of prefix covers its required actions,
    with the whole prefix (unrequired results included).

    With ``exact`` the distinct reported ids must equal the distinct required ids.
    """
    stage = ActionStage(complete_rules_rows, actions, with_distinct=exact, **kw)
    judged = stage.judged()
    passed = F.col("covered")
    if exact:
        passed = passed & (F.col("prefix_last.distinct") ==
                           F.size(F.array_distinct("required_action_ids")))
    emitted = judged.where(passed).select(*RULE_KEY, F.col("rule_ts").alias("ts"),
                                          F.col("prefix_len").alias("result_count"))
    out = gather_prefixes(emitted, RULE_KEY, "transfer_id", "result_count", stage.entries(),
                          "pos", "entry", "action_results")
    return out.select(*RULE_KEY, "ts", "result_count", "action_results")


def window_pairs(complete_rules_rows: DataFrame, actions: DataFrame,
                 within_seconds: int = WITHIN_SECONDS, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """Each action version paired with every rule aggregate within the window, or alone."""
    return ActionStage(complete_rules_rows, actions, chunk_width).window_pairs(within_seconds)


def join_rules_within(complete_rules_rows: DataFrame, actions: DataFrame, **kw) -> DataFrame:
    """Every (action version, rule aggregate within two hours) pair, unpaired versions kept."""
    return window_pairs(complete_rules_rows, actions, **kw).select(
        "transfer_id", "action_partition", "action_seq", "action_ts", "result_count",
        "rule_partition", "rule_seq", "rule_ts", "covered")


def discarded_window_completions(complete_rules_rows: DataFrame, actions: DataFrame, **kw) -> DataFrame:
    """The covered pairs of the two-hour branch (computed, never sent on)."""
    return (window_pairs(complete_rules_rows, actions, **kw).where("covered")
            .select("transfer_id", "action_partition", "action_seq", "rule_partition", "rule_seq",
                    "action_ts", "rule_ts", "result_count"))


def complete_actions_either(complete_rules_rows: DataFrame, actions: DataFrame,
                            chunk_width: int = OFFSET_CHUNK, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """Action stage firing on either input: as-of completions plus covered window pairs,
    each action version once."""
    stage = ActionStage(complete_rules_rows, actions, chunk_width)
    asof = stage.judged().where("covered").select("transfer_id", F.col("prefix_len").alias("pos"))
    chosen = asof.unionByName(stage.covering_versions(within_seconds)).distinct()
    ids = stage.versions.select("transfer_id", F.col("result_count").alias("pos"),
                                F.col("partition").alias("action_partition"), F.col("offset").alias("action_seq"),
                                F.col("ts_max").alias("ts"))
    chosen = chosen.join(ids, ["transfer_id", "pos"]).withColumnRenamed("pos", "result_count")
    key = ["transfer_id", "action_partition", "action_seq"]
    out = gather_prefixes(chosen, key, "transfer_id", "result_count", stage.entries(),
                          "pos", "entry", "action_results")
    return out.select(*key, "ts", "result_count", "action_results")


# Table-level forms -------------------------------------------------------------------

def action_changelog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each transfer's action aggregate, from the exported action topic."""
    return action_changelog(load_logs(spark, tables_dir).actions)


def collect_action_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final action aggregate of every transfer, from the exported action topic."""
    return collect_action_results(load_logs(spark, tables_dir).actions)


def join_actions_asof_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule aggregates paired as-of with the action aggregate, from both topics."""
    logs = load_logs(spark, tables_dir)
    return join_actions_asof(complete_rules(logs.verdicts), logs.actions)


def join_rules_within_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action versions paired with rule aggregates within two hours, from both topics."""
    logs = load_logs(spark, tables_dir)
    return join_rules_within(complete_rules(logs.verdicts), logs.actions)


def discarded_window_completions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covered window pairs of the two-hour branch, from both topics."""
    logs = load_logs(spark, tables_dir)
    return discarded_window_completions(complete_rules(logs.verdicts), logs.actions)


def complete_actions_exact_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action stage with set-equality coverage, from both topics."""
    logs = load_logs(spark, tables_dir)
    return complete_actions(complete_rules(logs.verdicts), logs.actions, exact=True)


# Reference SQL (DuckDB), used by tests as an independent oracle: positions, running
# timestamps and prefixes from window functions, coverage by explicit list tests.
ACTION_POSITIONS_CTE = """
, apos AS (
  SELECT transfer_id, "partition", "offset", "timestamp", action_id, rule_id, status,
         row_number() OVER w AS n, max("timestamp") OVER w AS run_ts,
         sum(CASE WHEN first_of_id THEN 1 ELSE 0 END) OVER w AS distinct_so_far,
         list(action_id) OVER w AS ids
  FROM (SELECT *, row_number() OVER (PARTITION BY transfer_id, action_id ORDER BY "offset", "partition") = 1
                  AS first_of_id FROM actions)
  WINDOW w AS (PARTITION BY transfer_id ORDER BY "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


def _covers_sql(required: str, reported: str) -> str:
    return (f"(len([x for x in {required} if NOT coalesce(list_bool_or([y IS NOT DISTINCT FROM x "
            f"for y in {reported}]), false)]) = 0)")


def _distinct_with_null_sql(xs: str) -> str:
    return f"(len(list_distinct({xs})) + CASE WHEN len([e for e in {xs} if e IS NULL]) > 0 THEN 1 ELSE 0 END)"


ASOF_CTE = COMPLETE_RULES_CTE + ACTION_POSITIONS_CTE + f"""
, asof_prefix AS (
  SELECT r.transfer_id, r."partition" AS rule_partition, r.seq AS rule_seq, r.ts AS rule_ts,
         any_value(r.required_action_ids) AS required_action_ids,
         count(a.n) AS prefix_len, arg_max(a."partition", a.n) AS last_partition,
         arg_max(a."offset", a.n) AS last_seq, max(a.run_ts) AS action_ts,
         list({{'action_id': a.action_id, 'rule_id': a.rule_id, 'status': a.status}} ORDER BY a.n)
           FILTER (WHERE a.n IS NOT NULL) AS action_results,
         coalesce(list(a.action_id ORDER BY a.n) FILTER (WHERE a.n IS NOT NULL), []) AS prefix_ids
  FROM complete_rules r LEFT JOIN apos a ON a.transfer_id = r.transfer_id AND a.run_ts <= r.ts
  GROUP BY r.transfer_id, r."partition", r.seq, r.ts)
, judged AS (
  SELECT *, prefix_len > 0 AND {_covers_sql('required_action_ids', 'prefix_ids')} AS covered,
         prefix_len > 0 AND {_covers_sql('required_action_ids', 'prefix_ids')}
           AND {_distinct_with_null_sql('prefix_ids')} = {_distinct_with_null_sql('required_action_ids')} AS exact
  FROM asof_prefix)
, window_pairs AS (
  SELECT a.transfer_id, a."partition" AS action_partition, a."offset" AS action_seq, a.run_ts AS action_ts,
         a.n AS result_count, r."partition" AS rule_partition, r.seq AS rule_seq, r.ts AS rule_ts,
         coalesce(r.seq IS NOT NULL AND {_covers_sql('r.required_action_ids', 'a.ids')}, false) AS covered
  FROM apos a LEFT JOIN complete_rules r ON r.transfer_id = a.transfer_id
       AND r.ts BETWEEN a.run_ts - INTERVAL 2 HOUR AND a.run_ts + INTERVAL 2 HOUR)
"""

# Every version of each transfer's action aggregate.
ACTION_CHANGELOG_SQL = compose_checked_sql(ACTION_POSITIONS_CTE, """
SELECT transfer_id, "partition", "offset" AS seq, run_ts AS ts, n AS result_count,
       distinct_so_far AS distinct_action_ids FROM apos""")

# Each rule aggregate with its as-of action prefix.
JOIN_ACTIONS_ASOF_SQL = compose_checked_sql(ASOF_CTE, """
SELECT transfer_id, rule_partition, rule_seq, rule_ts, CASE WHEN prefix_len > 0 THEN prefix_len END AS result_count,
       last_partition AS last_action_partition, last_seq AS last_action_seq, action_ts, covered FROM judged""")

# The action stage.
COMPLETE_ACTIONS_SQL = compose_checked_sql(ASOF_CTE, """
SELECT transfer_id, rule_partition, rule_seq, rule_ts AS ts, prefix_len AS result_count, action_results
FROM judged WHERE covered""")

# The action stage with set-equality coverage.
COMPLETE_ACTIONS_EXACT_SQL = compose_checked_sql(ASOF_CTE, """
SELECT transfer_id, rule_partition, rule_seq, rule_ts AS ts, prefix_len AS result_count, action_results
FROM judged WHERE exact""")

# Action versions paired with rule aggregates within two hours.
JOIN_RULES_WITHIN_SQL = compose_checked_sql(ASOF_CTE, "SELECT * FROM window_pairs")

# The covered pairs of the two-hour branch.
DISCARDED_WINDOW_COMPLETIONS_SQL = compose_checked_sql(ASOF_CTE, """
SELECT transfer_id, action_partition, action_seq, rule_partition, rule_seq, action_ts, rule_ts, result_count
FROM window_pairs WHERE covered""")

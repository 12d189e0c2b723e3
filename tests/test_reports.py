"""Changelogs, aggregates, the as-of join, status and topic reports against brute force."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from quorum.plans import actions as A
from quorum.plans import reports as R
from quorum.plans.inputs import load_logs
from quorum.plans.rules import coalesce_changelog, collect_rule_results, complete_rules, rule_changelog
from tests import replay
from tests.conftest import data_dir
from tests.helpers import raw_records, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    v_raw = raw_records(os.path.join(folder, "verdict_log.parquet"))
    a_raw = raw_records(os.path.join(folder, "action_log.parquet"))
    verdicts, _ = replay.load(v_raw, "verdict")
    actions, _ = replay.load(a_raw, "action")
    return {"raw": v_raw + a_raw, "verdicts": verdicts, "actions": actions, "logs": load_logs(spark, folder),
            "folder": folder}


def same(df, want):
    assert Counter(rows_of(df)) == Counter(want)


def test_rule_changelog(case):
    same(rule_changelog(case["logs"].verdicts, chunk_width=4), replay.rule_changelog(case["verdicts"]))


def test_action_changelog(case):
    same(A.action_changelog(case["logs"].actions, chunk_width=4), replay.action_changelog(case["actions"]))


def test_collect_rule_results(case):
    same(collect_rule_results(case["logs"].verdicts), replay.collect_rule_results(case["verdicts"]))


def test_join_actions_asof(case):
    rules = complete_rules(case["logs"].verdicts)
    same(A.join_actions_asof(rules, case["logs"].actions, chunk_seconds=300),
         replay.join_actions_asof(replay.complete_rules(case["verdicts"]), case["actions"]))


def test_complete_actions_either(case):
    rules = complete_rules(case["logs"].verdicts)
    same(A.complete_actions_either(rules, case["logs"].actions),
         replay.complete_actions_either(replay.complete_rules(case["verdicts"]), case["actions"]))


def test_transfer_timeline(case):
    same(R.transfer_timeline(case["logs"], chunk_seconds=600),
         replay.transfer_timeline(case["verdicts"], case["actions"]))


def test_candidate_versions(case):
    same(R.candidate_versions(case["logs"], chunk_width=4), replay.candidate_versions(case["verdicts"]))


def test_late_records(case):
    per = defaultdict(list)
    for r in case["raw"]:
        per[(r["topic"], r["partition"])].append(r)
    want = []
    for (topic, part), rows in per.items():
        best = None
        for r in sorted(rows, key=lambda x: x["offset"]):
            if best is not None and r["timestamp"] < best - timedelta(hours=24):
                want.append((topic, part, r["offset"], r["timestamp"], best,
                             int((best - r["timestamp"]).total_seconds() // 1)))
            best = r["timestamp"] if best is None else max(best, r["timestamp"])
    same(R.late_records(case["logs"], chunk_width=64), want)


def test_redelivered_and_dedupe(case):
    groups = defaultdict(list)
    for r in case["raw"]:
        groups[(r["topic"], r["key"], r["value"], r["timestamp"])].append(r)
    firsts = {k: min(v, key=lambda x: (x["offset"], x["partition"])) for k, v in groups.items()}
    same(R.redelivered_records(case["logs"]),
         [(k[0], f["partition"], f["offset"], len(groups[k])) for k, f in firsts.items() if len(groups[k]) > 1])
    got = rows_of(R.dedupe_redeliveries(case["logs"]).select("topic", "partition", "offset"))
    assert Counter(got) == Counter((f["topic"], f["partition"], f["offset"]) for f in firsts.values())


def test_topic_offset_ranges(case):
    per = defaultdict(list)
    for r in case["raw"]:
        per[(r["topic"], r["partition"])].append(r)
    want = []
    for (topic, part), rows in per.items():
        offs = [r["offset"] for r in rows]
        want.append((topic, part, len(rows), min(offs), max(offs), max(offs) - min(offs) + 1 - len(rows),
                     min(r["timestamp"] for r in rows), max(r["timestamp"] for r in rows)))
    same(R.topic_offset_ranges(case["logs"]), want)


def test_undeclared_and_drift(case):
    undeclared, drift = [], []
    for r in case["verdicts"]:
        declared = [x["id"] for x in r["candidate"]["rules"]]
        mine = [a["id"] for a in r["rule"]["actions"]]
        if r["rule"]["id"] not in declared:
            undeclared.append((r["partition"], r["offset"], r["transfer_id"], r["rule"]["id"], r["matched"],
                               tuple(declared)))
        else:
            theirs = [a["id"] for a in next(x for x in r["candidate"]["rules"] if x["id"] == r["rule"]["id"])["actions"]]
            if mine != theirs:
                drift.append((r["partition"], r["offset"], r["transfer_id"], r["rule"]["id"], r["matched"],
                              tuple(mine), tuple(theirs)))
    same(R.undeclared_rule_verdicts(case["logs"]), undeclared)
    same(R.rule_action_drift(case["logs"]), drift)


def test_hot_keys_are_ranked_counts(case):
    counts = Counter(r["transfer_id"] for r in case["verdicts"] + case["actions"])
    total = sum(counts.values())
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = rows_of(R.hot_transfer_keys(case["logs"]).orderBy("rank"))
    assert [(g[0], g[1], g[2]) for g in got] == [(i + 1, k, n) for i, (k, n) in enumerate(best)]
    assert all(abs(g[5] - g[2] / total) < 1e-12 for g in got)


@pytest.mark.parametrize("interval", [1, 600])
def test_coalesce_changelog(case, interval):
    same(coalesce_changelog(case["logs"].verdicts, interval_seconds=interval),
         replay.coalesce_changelog(case["verdicts"], interval))


def test_overshoot_and_early_gate(case):
    same(R.overshoot_transfers(case["logs"]), replay.overshoot_transfers(case["verdicts"]))
    same(R.early_gate_transfers(case["logs"]), replay.early_gate_transfers(case["verdicts"]))


def test_state_reads_gather_only_ids(spark):
    schema = ("transfer_id string, partition int, offset bigint, ts timestamp, action_id string, status string, matched boolean, "
              "rule struct<id:string,actions:array<struct<id:string>>>, candidate struct<rules:array<struct<id:string>>>")
    at = datetime(2026, 1, 1)
    # Made-up records, out of order and with a null id.
    rows = spark.createDataFrame([("t", p, o, at, a, "DONE", True, (r, [("x",)]), ([("r1",)],))
                                  for p, o, a, r in [(1, 7, "b", "r2"), (0, 9, None, "r1"), (0, 7, "a", "r1")]], schema)
    for store, ids in ((collect_rule_results, ["r1", "r2", "r1"]), (A.collect_action_results, ["a", "b", None])):
        found = store(rows, ids_only=True)
        assert [tuple(r) for r in found.collect()] == [("t", 3, ids, 0, 9, at)]
        assert "struct<" not in found.schema["ids"].dataType.simpleString()


def raw_records_plain(path):
    from tests.helpers import _naive
    import pyarrow.parquet as pq
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        r["requested_at"] = _naive(r["requested_at"])
    return rows


def test_collect_action_results(case):
    same(A.collect_action_results(case["logs"].actions), replay.collect_action_results(case["actions"]))


def test_latest_candidate(case):
    same(R.latest_candidate(case["logs"]), replay.latest_candidate(case["verdicts"], case["actions"]))


def test_approximate_reports_within_bounds(case):
    records = case["verdicts"] + case["actions"]
    per_hour = defaultdict(list)
    for r in records:
        per_hour[r["ts"].replace(minute=0, second=0, microsecond=0)].append(r["transfer_id"])
    got = {r[0]: r for r in rows_of(R.distinct_transfers_hourly(case["logs"]))}
    assert set(got) == set(per_hour)
    for hour, ids in per_hour.items():
        assert got[hour][1] == len(ids)
        assert abs(got[hour][2] - len(set(ids))) <= 0.05 * len(set(ids))
    counts, n = Counter(r["transfer_id"] for r in records), len(records)
    heavy = {r[0]: r for r in rows_of(R.heavy_hitter_transfers(case["logs"]))}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[t] >= 0.009 * n and abs(r[1] - counts[t]) <= 0.001 * n for t, r in heavy.items())

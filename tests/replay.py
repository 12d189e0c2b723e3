"""A record-at-a-time replay of the completion rules, in plain Python.

It shares no code with the Spark jobs: records are decoded with the ``json`` module and
aggregates are folded one record at a time, the way a single stream processor would.
Tests compare the distributed jobs with it on small logs.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import timedelta

STATUSES = {"REJECT", "RETRY", "NOT_APPLICABLE", "FALLBACK"}


class _Malformed(Exception):
    pass


def _string(x):
    if x is not None and not isinstance(x, str):
        raise _Malformed
    return x


def _list(x):
    if x is not None and not isinstance(x, list):
        raise _Malformed
    return x or []


def _obj(x):
    if x is not None and not isinstance(x, dict):
        raise _Malformed
    return x


def _rule(r, nulls):
    r = _obj(r) or {}
    rid = _string(r.get("id"))
    actions = []
    for a in _list(r.get("actions")):
        if a is None:
            nulls.append(1)
            continue
        a = _obj(a)
        actions.append({"id": _string(a.get("id"))})
    return {"id": rid if rid is not None else "undefined", "actions": actions}


def _candidate(c, nulls):
    c = _obj(c) or {}
    tid = _string(c.get("transferId"))
    rules = []
    for r in _list(c.get("rules")):
        if r is None:
            nulls.append(1)
            continue
        rules.append(_rule(_obj(r), nulls))
    return {"transferId": tid if tid is not None else "undefined", "rules": rules}


def decode(record: dict, kind: str):
    """(decoded payload, None) or (None, reason) for one raw record."""
    value = record["value"]
    if value is None:
        return None, "null_value"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    nulls: list = []
    try:
        rule = _rule(obj.get("rule"), nulls) if obj.get("rule") is not None else None
        cand = _candidate(obj.get("candidate"), nulls) if obj.get("candidate") is not None else None
        if kind == "verdict":
            matched = obj.get("matched")
            if matched is not None and not isinstance(matched, bool):
                raise _Malformed
            required = [rule, cand, matched]
            extra = {"matched": matched}
        else:
            action = _obj(obj.get("action"))
            action_id = _string(action.get("id")) if action is not None else None
            status = _string(obj.get("actionResultStatus"))
            required = [action, rule, cand, status]
            extra = {"action_id": action_id, "status": status}
    except _Malformed:
        return None, "malformed"
    if any(x is None for x in required):
        return None, "missing_field"
    if nulls:
        return None, "null_element"
    if kind == "action" and extra["status"] not in STATUSES:
        return None, "unknown_status"
    return {"rule": rule, "candidate": cand, **extra}, None


def load(records: list[dict], kind: str):
    """Decode raw records; return (valid rows sorted in arrival order, rejects)."""
    valid, rejects = [], []
    for rec in records:
        payload, reason = decode(rec, kind)
        if reason:
            rejects.append((rec["topic"], rec["partition"], rec["offset"], reason))
            continue
        valid.append({"partition": rec["partition"], "offset": rec["offset"], "ts": rec["timestamp"],
                      "transfer_id": payload["candidate"]["transferId"], **payload})
    valid.sort(key=lambda r: (r["offset"], r["partition"]))
    return valid, rejects


def by_transfer(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["transfer_id"]].append(r)
    return out


def complete_rules(verdicts):
    """Rule stage: (transfer, partition, seq, ts, count, declared ids, verdicts, required)."""
    out = []
    for tid, rows in by_transfer(verdicts).items():
        entries, ts_max = [], None
        for r in rows:
            entries.append((r["rule"]["id"], r["matched"], tuple(a["id"] for a in r["rule"]["actions"])))
            ts_max = r["ts"] if ts_max is None else max(ts_max, r["ts"])
            declared = r["candidate"]["rules"]
            if len(declared) > 0 and len(entries) == len(declared):
                required = tuple(a for e in entries if e[1] for a in e[2])
                out.append((tid, r["partition"], r["offset"], ts_max, len(entries),
                            tuple(x["id"] for x in declared), tuple(entries), required))
    return out


def action_versions(actions):
    """Per transfer: list of (partition, offset, running ts, entry) in arrival order."""
    out = {}
    for tid, rows in by_transfer(actions).items():
        vs, ts_max = [], None
        for r in rows:
            ts_max = r["ts"] if ts_max is None else max(ts_max, r["ts"])
            vs.append((r["partition"], r["offset"], ts_max, (r["action_id"], r["rule"]["id"], r["status"])))
        out[tid] = vs
    return out


def asof_prefix(versions, rule_ts):
    n = 0
    for v in versions:
        if v[2] > rule_ts:
            break
        n += 1
    return versions[:n]


def covers(prefix_entries, required, exact=False):
    reported = {e[0] for e in prefix_entries}
    if exact:
        return reported == set(required)
    return set(required) <= reported


def complete_actions(rule_rows, actions, exact=False):
    """(transfer, rule partition, rule seq, ts, result count, action results)."""
    versions = action_versions(actions)
    out = []
    for (tid, part, seq, ts, _n, _d, _v, required) in rule_rows:
        prefix = asof_prefix(versions.get(tid, []), ts)
        entries = [v[3] for v in prefix]
        if prefix and covers(entries, required, exact):
            out.append((tid, part, seq, ts, len(prefix), tuple(entries)))
    return out


def join_rules_within(rule_rows, actions, within=timedelta(hours=2)):
    """(transfer, action partition, action seq, action ts, count, rule partition, rule seq,
    rule ts, covered) for every version and rule aggregate within the window."""
    versions = action_versions(actions)
    rules_of = defaultdict(list)
    for r in rule_rows:
        rules_of[r[0]].append(r)
    out = []
    for tid, vs in versions.items():
        for i, (part, off, ts, _e) in enumerate(vs):
            entries = [v[3] for v in vs[:i + 1]]
            partners = [r for r in rules_of.get(tid, []) if abs(r[3] - ts) <= within]
            if not partners:
                out.append((tid, part, off, ts, i + 1, None, None, None, False))
            for r in partners:
                out.append((tid, part, off, ts, i + 1, r[1], r[2], r[3], covers(entries, r[7])))
    return out


def rule_changelog(verdicts):
    """(transfer, partition, seq, ts, verdict count, declared count, matched count)."""
    out = []
    for tid, rows in by_transfer(verdicts).items():
        n = m = 0
        ts_max = None
        for r in rows:
            n += 1
            m += 1 if r["matched"] else 0
            ts_max = r["ts"] if ts_max is None else max(ts_max, r["ts"])
            out.append((tid, r["partition"], r["offset"], ts_max, n, len(r["candidate"]["rules"]), m))
    return out


def action_changelog(actions):
    """(transfer, partition, seq, ts, result count, distinct action ids so far)."""
    out = []
    for tid, rows in by_transfer(actions).items():
        seen, ts_max = set(), None
        for i, r in enumerate(rows):
            seen.add(r["action_id"])
            ts_max = r["ts"] if ts_max is None else max(ts_max, r["ts"])
            out.append((tid, r["partition"], r["offset"], ts_max, i + 1, len(seen)))
    return out


def collect_rule_results(verdicts):
    out = []
    for tid, rows in by_transfer(verdicts).items():
        entries = tuple((r["rule"]["id"], r["matched"], tuple(a["id"] for a in r["rule"]["actions"])) for r in rows)
        required = tuple(a for e in entries if e[1] for a in e[2])
        last = rows[-1]
        out.append((tid, len(rows), entries, tuple(x["id"] for x in last["candidate"]["rules"]), required,
                    last["partition"], last["offset"], max(r["ts"] for r in rows)))
    return out


def join_actions_asof(rule_rows, actions):
    """(transfer, rule partition, rule seq, rule ts, count, last partition, last seq, ts, covered)."""
    versions = action_versions(actions)
    out = []
    for (tid, part, seq, ts, _n, _d, _v, required) in rule_rows:
        prefix = asof_prefix(versions.get(tid, []), ts)
        if not prefix:
            out.append((tid, part, seq, ts, None, None, None, None, False))
            continue
        last = prefix[-1]
        out.append((tid, part, seq, ts, len(prefix), last[0], last[1], last[2],
                    covers([v[3] for v in prefix], required)))
    return out


def complete_actions_either(rule_rows, actions):
    """(transfer, action partition, action seq, ts, count, results) per chosen version."""
    versions = action_versions(actions)
    chosen = set()
    for (tid, _p, _s, ts, _n, _d, _v, required) in rule_rows:
        prefix = asof_prefix(versions.get(tid, []), ts)
        if prefix and covers([v[3] for v in prefix], required):
            chosen.add((tid, len(prefix)))
    for row in join_rules_within(rule_rows, actions):
        if row[8]:
            chosen.add((row[0], row[4]))
    out = []
    for tid, n in chosen:
        vs = versions[tid]
        last = vs[n - 1]
        out.append((tid, last[0], last[1], last[2], n, tuple(v[3] for v in vs[:n])))
    return out


def transfer_status(verdicts, actions):
    rules = complete_rules(verdicts)
    done = complete_actions(rules, actions)
    vt, at = by_transfer(verdicts), by_transfer(actions)
    fired, completions = Counter(r[0] for r in rules), Counter(d[0] for d in done)
    out = []
    for tid in set(vt) | set(at):
        vs, as_ = vt.get(tid, []), at.get(tid, [])
        stamps = [r["ts"] for r in vs + as_]
        stage = "complete" if completions[tid] else ("awaiting_actions" if fired[tid] else "awaiting_verdicts")
        out.append((tid, stage, len(vs), len(vs[-1]["candidate"]["rules"]) if vs else None, len(as_),
                    fired[tid], completions[tid], min(stamps), max(stamps)))
    return out


def transfer_timeline(verdicts, actions):
    rows = ([("verdict", 1, r) for r in verdicts] + [("action", 0, r) for r in actions])
    per = defaultdict(list)
    for side, rank, r in rows:
        per[r["transfer_id"]].append((r["ts"], rank, r["offset"], r["partition"], side, r))
    out = []
    for tid, items in per.items():
        for step, (ts, _rank, off, part, side, r) in enumerate(sorted(items, key=lambda x: x[:4]), start=1):
            if side == "verdict":
                out.append((side, part, off, tid, step, ts, r["rule"]["id"], r["matched"], None, None))
            else:
                out.append((side, part, off, tid, step, ts, r["rule"]["id"], None, r["action_id"], r["status"]))
    return out


def candidate_versions(verdicts):
    out = []
    for tid, rows in by_transfer(verdicts).items():
        runs = []
        for r in rows:
            if runs and runs[-1][0] == r["candidate"]:
                runs[-1][3] += 1
            else:
                runs.append([r["candidate"], r["partition"], r["offset"], 1])
        if len(runs) >= 2:
            for i, (cand, part, off, n) in enumerate(runs, start=1):
                out.append((tid, i, part, off, n, tuple(x["id"] for x in cand["rules"])))
    return out



def coalesce_changelog(verdicts, interval_seconds=1):
    """(transfer, window start, partition, seq, count, declared, fires) per interval."""
    from datetime import datetime
    last = {}
    epoch = datetime(1970, 1, 1)
    for (tid, part, seq, ts, n, declared, _m) in rule_changelog(verdicts):
        micros = (ts - epoch) // timedelta(microseconds=1)
        width = int(interval_seconds * 1_000_000)
        start = epoch + timedelta(microseconds=(micros // width) * width)
        key = (tid, start)
        if key not in last or (seq, part) > (last[key][1], last[key][0]):
            last[key] = (part, seq, n, declared)
    return [(k[0], k[1], v[0], v[1], v[2], v[3], v[3] > 0 and v[2] == v[3]) for k, v in last.items()]


def derived(verdicts, actions):
    """Shared pieces for the transfer-level reports."""
    rules = complete_rules(verdicts)
    done = complete_actions(rules, actions)
    return rules, done


def completion_audit(verdicts, actions):
    """(stage, transfer, partition, seq, other partition, other seq, have, need, passed)."""
    out = []
    for (tid, part, seq, _ts, n, declared, _m) in rule_changelog(verdicts):
        out.append(("rules", tid, part, seq, None, None, n, declared, declared > 0 and n == declared))
    rules = complete_rules(verdicts)
    versions = action_versions(actions)
    for (tid, part, seq, ts, _n, _d, _v, required) in rules:
        prefix = [v[3][0] for v in asof_prefix(versions.get(tid, []), ts)]
        have = sum(1 for x in required if x in set(prefix))
        out.append(("actions", tid, part, seq, None, None, have, len(required),
                    bool(prefix) and set(required) <= set(prefix)))
    by_key = {(r[0], r[1], r[2]): r for r in rules}
    for row in join_rules_within(rules, actions):
        tid, apart, aseq, _ats, n, rpart, rseq, _rts, covered = row
        if rseq is None:
            out.append(("window", tid, apart, aseq, None, None, 0, 0, False))
            continue
        required = by_key[(tid, rpart, rseq)][7]
        ids = {v[3][0] for v in versions[tid][:n]}
        out.append(("window", tid, apart, aseq, rpart, rseq, sum(1 for x in required if x in ids), len(required),
                    covered))
    return out


def missing_verdicts(verdicts):
    rules = complete_rules(verdicts)
    fired = {r[0] for r in rules}
    out = []
    for tid, rows in by_transfer(verdicts).items():
        declared = [x["id"] for x in rows[-1]["candidate"]["rules"]]
        seen = {r["rule"]["id"] for r in rows}
        for rid in dict.fromkeys(declared):
            if rid not in seen:
                out.append((tid, rid, len(declared), tid in fired))
    return out


def missing_actions(verdicts, actions):
    rules, done = derived(verdicts, actions)
    completed = {d[0] for d in done}
    last = {}
    for r in rules:
        if r[0] not in last or (r[2], r[1]) > (last[r[0]][2], last[r[0]][1]):
            last[r[0]] = r
    reported = defaultdict(set)
    for a in actions:
        reported[a["transfer_id"]].add(a["action_id"])
    return [(tid, x, tid in completed) for tid, r in last.items() for x in dict.fromkeys(r[7])
            if x not in reported[tid]]


def pending_transfers(verdicts, actions):
    rules, done = derived(verdicts, actions)
    completed = {d[0] for d in done}
    last = {}
    for r in rules:
        if r[0] not in last or (r[2], r[1]) > (last[r[0]][2], last[r[0]][1]):
            last[r[0]] = r
    per = by_transfer(actions)
    out = []
    for tid, r in last.items():
        if tid in completed:
            continue
        acts = per.get(tid, [])
        ids = {a["action_id"] for a in acts}
        out.append((tid, r[2], r[3], len(set(r[7])), len(acts), bool(acts) and set(r[7]) <= ids,
                    max((a["ts"] for a in acts), default=None)))
    return out


def overshoot_transfers(verdicts):
    fired = {r[0] for r in complete_rules(verdicts)}
    out = []
    for tid, rows in by_transfer(verdicts).items():
        declared = len(rows[-1]["candidate"]["rules"])
        if len(rows) > declared:
            out.append((tid, declared, len(rows), len({r["rule"]["id"] for r in rows}), tid in fired))
    return out


def early_gate_transfers(verdicts):
    out = []
    for (tid, part, seq, _ts, n, declared, entries, _req) in complete_rules(verdicts):
        seen = {e[0] for e in entries}
        missing = tuple(dict.fromkeys(d for d in declared if d not in seen))
        if missing:
            out.append((tid, part, seq, missing, n - len({d for d in declared if d in seen})))
    return out


def completion_latency(verdicts, actions):
    rules, done = derived(verdicts, actions)
    first_ts = {tid: min(r["ts"] for r in rows) for tid, rows in by_transfer(verdicts).items()}
    rules_ts, done_ts = {}, {}
    for r in sorted(rules, key=lambda r: (r[2], r[1])):
        rules_ts.setdefault(r[0], r[3])
    for d in sorted(done, key=lambda d: (d[2], d[1])):
        done_ts.setdefault(d[0], d[3])
    out = []
    for tid, rts in rules_ts.items():
        dts = done_ts.get(tid)
        out.append((tid, first_ts[tid], rts, dts, (rts - first_ts[tid]).total_seconds(),
                    (dts - first_ts[tid]).total_seconds() if dts else None))
    return out


def hourly_completions(verdicts, actions):
    rules, done = derived(verdicts, actions)
    per = defaultdict(lambda: [0, 0, set()])
    for r in rules:
        h = r[3].replace(minute=0, second=0, microsecond=0)
        per[h][0] += 1
        per[h][2].add(r[0])
    for d in done:
        h = d[3].replace(minute=0, second=0, microsecond=0)
        per[h][1] += 1
        per[h][2].add(d[0])
    return [(h, a, b, len(c)) for h, (a, b, c) in per.items()]


def scan_state(verdicts, actions):
    out = []
    for store, rows_of, ids in (("rules", by_transfer(verdicts), lambda r: r["rule"]["id"]),
                                ("actions", by_transfer(actions), lambda r: r["action_id"])):
        for tid, rows in rows_of.items():
            out.append((store, tid, len(rows), rows[-1]["partition"], rows[-1]["offset"],
                        max(r["ts"] for r in rows), tuple(ids(r) for r in rows)))
    return out


def lookup_state(lookups, verdicts, actions):
    state = {(s[0], s[1]): s for s in scan_state(verdicts, actions)}
    out = []
    for q in lookups:
        s = state.get((q["store"], q["transfer_id"]))
        out.append((q["lookup_id"], q["transfer_id"], q["store"], q["requested_at"], s is not None,
                    s[2] if s else None, s[4] if s else None, s[5] if s else None, s[6] if s else None))
    return out


def action_coverage_rates(verdicts, actions):
    rules = complete_rules(verdicts)
    versions = action_versions(actions)
    first = {}
    for r in sorted(rules, key=lambda r: (r[2], r[1])):
        first.setdefault(r[0], r)
    reported = defaultdict(set)
    for a in actions:
        reported[a["transfer_id"]].add(a["action_id"])
    per = defaultdict(lambda: [0, 0, 0])
    for tid, r in first.items():
        at_gate = {v[3][0] for v in asof_prefix(versions.get(tid, []), r[3])}
        for x in dict.fromkeys(r[7]):
            per[x][0] += 1
            per[x][1] += x in reported[tid]
            per[x][2] += x in at_gate
    return [(x, a, b, c, b / a) for x, (a, b, c) in per.items()]


def collect_action_results(actions):
    out = []
    for tid, rows in by_transfer(actions).items():
        entries = tuple((r["action_id"], r["rule"]["id"], r["status"]) for r in rows)
        last = rows[-1]
        out.append((tid, len(rows), entries, tuple(e[0] for e in entries),
                    tuple(x["id"] for x in last["candidate"]["rules"]), last["partition"], last["offset"],
                    max(r["ts"] for r in rows)))
    return out


def _cand(c):
    return (c["transferId"], tuple((r["id"], tuple((a["id"],) for a in r["actions"])) for r in c["rules"]))


def latest_candidate(verdicts, actions):
    out = []
    for source, rows_of in (("verdicts", by_transfer(verdicts)), ("actions", by_transfer(actions))):
        for tid, rows in rows_of.items():
            last = rows[-1]
            out.append((source, tid, last["partition"], last["offset"], _cand(last["candidate"])))
    return out


def stuck_transfers(verdicts, actions, as_of, idle_hours=6):
    out = []
    for (tid, stage, _v, _d, _r, _f, _c, _first, last) in transfer_status(verdicts, actions):
        if stage != "complete" and last < as_of - timedelta(hours=idle_hours):
            out.append((tid, stage, last, int((as_of - last).total_seconds() // 1)))
    return out

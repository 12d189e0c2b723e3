"""Edge cases of the completion rules on small hand-made logs.

One candidate declares rule-1 (actions action-1, action-2) and rule-2 (action-3). In each
case records arrive in the listed order, at minute 0 unless another minute is given.
Every payload here is made up for the test.
"""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quorum.functions import contains_actions
from quorum.plans.actions import complete_actions, discarded_window_completions
from quorum.plans.rules import complete_rules
from quorum.sources import split_action_results, split_verdicts

RULES = {"1": ["action-1", "action-2"], "2": ["action-3"]}
CANDIDATE = {"transferId": "transfer-5",
             "rules": [{"id": f"rule-{r}", "actions": [{"id": a} for a in acts]} for r, acts in RULES.items()]}
T0 = datetime(2026, 3, 2, 0, 0, 0)


def _rule(r):
    return {"id": f"rule-{r}", "actions": [{"id": a} for a in RULES.get(r, [])]}


def _logs(spark, arrivals: str):
    """``r1`` matched verdict for rule 1, ``u1`` unmatched, ``a1`` result for action 1;
    ``@m`` sets the minute."""
    verdicts, actions = [], []
    for offset, token in enumerate(arrivals.split()):
        name, _, minute = token.partition("@")
        ts = T0 + timedelta(minutes=int(minute or 0))
        if name[0] in "ru":
            value = {"rule": _rule(name[1:]), "candidate": CANDIDATE, "matched": name[0] == "r"}
            verdicts.append((b"transfer-5", json.dumps(value).encode(), "verdicts", 0, offset, ts, 0))
        else:
            owner = next((r for r, acts in RULES.items() if f"action-{name[1:]}" in acts), "9")
            value = {"action": {"id": f"action-{name[1:]}"}, "rule": _rule(owner), "candidate": CANDIDATE,
                     "actionResultStatus": "REJECT"}
            actions.append((b"transfer-5", json.dumps(value).encode(), "actions", 0, offset, ts, 0))
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    v, _ = split_verdicts(spark.createDataFrame(verdicts, schema))
    a, _ = split_action_results(spark.createDataFrame(actions, schema))
    return v, a


CASES = [
    ("actions first", "a1 a2 a3 r1@1 r2@2", 1, 1, 1),
    ("rules first", "r1 r2 a1@1 a2@2 a3@3", 1, 0, 1),
    ("equal timestamps", "a1 a2 a3 r1 r2", 1, 1, 1),
    ("verdict missing", "a1 a2 a3 r1@1", 0, 0, 0),
    ("action missing", "a1 a2 r1@1 r2@2", 1, 0, 0),
    ("duplicate opens the gate", "a1 a2 r1@1 r1@2 r2@3", 1, 1, 1),
    ("overshoot", "r1 r2 r2", 1, 0, 0),
    ("unmatched rule", "a3 u1@1 r2@2", 1, 1, 1),
    ("nothing required or reported", "u1 u2", 1, 0, 0),
    ("nothing required, one reported", "a1 u1@1 u2@2", 1, 1, 1),
    ("extra action", "a1 a2 a3 a9 r1@1 r2@2", 1, 1, 2),
    ("on the window's edge", "r1 r2 a1@1 a2@2 a3@120", 1, 0, 1),
    ("past the window", "r1 r2 a1@1 a2@2 a3@121", 1, 0, 0),
    ("actions long before", "a1 a2 a3 r1@180 r2@181", 1, 1, 0),
]


@pytest.mark.parametrize("name,arrivals,rules_out,done_out,window_out", CASES, ids=[c[0] for c in CASES])
def test_arrival_order(spark, name, arrivals, rules_out, done_out, window_out):
    verdicts, actions = _logs(spark, arrivals)
    rules = complete_rules(verdicts, chunk_width=2)
    assert rules.count() == rules_out
    assert complete_actions(rules, actions, chunk_width=2, chunk_seconds=60).count() == done_out
    assert discarded_window_completions(rules, actions).count() == window_out


def test_duplicate_verdicts_in_one_batch_fire_once(spark):
    verdicts, _ = _logs(spark, "r1 r2 r2")
    assert [r["verdict_count"] for r in complete_rules(verdicts).collect()] == [2]


@pytest.mark.parametrize("reported,required,subset,exact", [
    ([1, 2, 3], [1, 2, 3], True, True),
    ([1, 2, 3], [2, 3, 1], True, True),
    ([1, 2, 3], [1, 2], True, False),
    ([1, 2, 3], [1], True, False),
    ([1, 2], [1, 2, 3], False, False),
    ([None, 1], [None], True, False),
    ([1, 1, 2], [2, 1, 2], True, True),
])
def test_contains_actions(spark, reported, required, subset, exact):
    def ids(xs):
        return F.array(*[F.lit(None if x is None else f"action-{x}").cast("string") for x in xs])
    row = spark.range(1).select(contains_actions(ids(reported), ids(required)).alias("s"),
                                contains_actions(ids(reported), ids(required), exact=True).alias("e")).first()
    assert (row["s"], row["e"]) == (subset, exact)

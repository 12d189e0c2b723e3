"""The rule and action stages against the record-at-a-time replay model."""

import os
from collections import Counter

import pytest

from quorum.plans import actions as A
from quorum.plans.inputs import load_logs
from quorum.plans.rules import complete_rules
from tests import replay
from tests.conftest import data_dir
from tests.helpers import raw_records, rows_of

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    folder = data_dir(request.param)
    verdicts, v_rej = replay.load(raw_records(os.path.join(folder, "verdict_log.parquet")), "verdict")
    actions, a_rej = replay.load(raw_records(os.path.join(folder, "action_log.parquet")), "action")
    logs = load_logs(spark, folder)
    return {"folder": folder, "verdicts": verdicts, "actions": actions, "rejects": v_rej + a_rej,
            "logs": logs}


def test_rejects_match_model(case):
    logs = case["logs"]
    got = rows_of(logs.verdict_rejects.unionByName(logs.action_rejects)
                  .select("topic", "partition", "offset", "reason"))
    assert Counter(got) == Counter(case["rejects"])


def test_decoded_counts_match_model(case):
    assert case["logs"].verdicts.count() == len(case["verdicts"])
    assert case["logs"].actions.count() == len(case["actions"])


@pytest.mark.parametrize("width", [1 << 20, 8])
def test_complete_rules_matches_model(case, width):
    got = rows_of(complete_rules(case["logs"].verdicts, chunk_width=width))
    assert Counter(got) == Counter(replay.complete_rules(case["verdicts"]))


@pytest.mark.parametrize("exact", [False, True])
def test_complete_actions_matches_model(case, exact):
    rules = complete_rules(case["logs"].verdicts)
    got = rows_of(A.complete_actions(rules, case["logs"].actions, exact=exact, chunk_width=8,
                                     chunk_seconds=600))
    want = replay.complete_actions(replay.complete_rules(case["verdicts"]), case["actions"], exact=exact)
    assert Counter(got) == Counter(want)


def test_join_rules_within_matches_model(case):
    rules = complete_rules(case["logs"].verdicts)
    got = rows_of(A.join_rules_within(rules, case["logs"].actions))
    want = replay.join_rules_within(replay.complete_rules(case["verdicts"]), case["actions"])
    assert Counter(got) == Counter(want)

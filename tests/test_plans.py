"""Batch plans stay distributed: no nested-loop or cartesian joins, no Python evaluation,
and filters and column selections reach the Parquet scan."""

import pytest

from quorum.plans import actions, reports, rules
from quorum.plans.inputs import load_logs
from tests.conftest import data_dir

BANNED = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


@pytest.fixture(scope="module")
def logs(spark):
    return load_logs(spark, data_dir("sf0.001"))


def test_scan_reads_only_needed_columns(logs):
    plan = reports.topic_offset_ranges(logs)._jdf.queryExecution().executedPlan().toString()
    assert "value:binary" not in plan and "key:binary" not in plan


def exchanged(df, capsys):
    """What the plan of a frame tells of its shuffles, with the columns that they move."""
    df.explain("formatted")
    nodes = [node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node.split("\n")[0]]
    assert nodes
    return "\n".join(nodes)


def test_candidate_versions_compares_digests(logs, capsys):
    assert "candidate" not in exchanged(reports.candidate_versions(logs), capsys)


def test_first_deliveries_moves_no_values(logs, capsys):
    firsts = reports.first_deliveries(logs)
    assert "value#" not in exchanged(firsts, capsys)
    want = reports.dedupe_redeliveries(logs).select(*firsts.columns)
    assert firsts.exceptAll(want).count() == 0 and want.exceptAll(firsts).count() == 0

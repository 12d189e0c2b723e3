"""Column expressions shared by batch and streaming jobs.

Action ids are compared exactly: case, white space and Unicode form all count, and a null
id equals a null id. Spark's array functions treat nulls as values in ``array_except``
and ``array_distinct``, which gives exactly that rule; we never use ``array_contains``
(null-unaware) for coverage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_order() -> list[str]:
    """The order records of one transfer arrived in: ascending offset, then partition."""
    return ["offset", "partition"]


def rule_ids(rules: Column) -> Column:
    """The ids of a list of rules, in order."""
    return F.transform(rules, lambda r: r["id"])


def action_ids(actions: Column) -> Column:
    """The ids of a list of actions, in order, nulls kept."""
    return F.transform(actions, lambda a: a["id"])


def required_actions(verdicts: Column) -> Column:
    """Action ids of the matched verdicts' own rules, concatenated in order, repeats kept."""
    return F.flatten(F.transform(F.filter(verdicts, lambda v: v["matched"]), lambda v: v["action_ids"]))


def reported_actions(action_results: Column) -> Column:
    """The action id of every collected result, in order."""
    return F.transform(action_results, lambda r: r["action_id"])


def contains_actions(reported: Column, required: Column, exact: bool = False) -> Column:
    """Whether ``reported`` covers ``required`` (subset), or equals it as a set if ``exact``."""
    covered = F.size(F.array_except(required, reported)) == 0
    if exact:
        return covered & (F.size(F.array_except(reported, required)) == 0)
    return covered


def covered_at(first_positions: Column, length: Column) -> Column:
    """Coverage from first-report positions: every required id was first reported at a
    position <= ``length`` (null = never reported), and the prefix is not empty."""
    return (length > 0) & F.forall(first_positions, lambda f: f.isNotNull() & (f <= length))


def covered_count_at(first_positions: Column, length: Column) -> Column:
    """How many required entries a prefix of ``length`` results covers."""
    return F.size(F.filter(first_positions, lambda f: f.isNotNull() & (f <= length))).cast("bigint")

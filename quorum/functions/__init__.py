"""Column expressions over the nested record types."""

from quorum.functions.columns import (
    rule_ids, action_ids, required_actions, reported_actions,
    contains_actions, covered_at, covered_count_at, arrival_order,
)

__all__ = [
    "rule_ids", "action_ids", "required_actions",
    "reported_actions", "contains_actions", "covered_at", "covered_count_at", "arrival_order",
]

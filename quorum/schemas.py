"""Record types of the two topics and of the aggregates, as Spark DDL.

The wire format is JSON. Both payload types repeat the whole candidate, so the set of
expected results travels with every record.
"""

from __future__ import annotations

ACTION = "struct<id:string>"
RULE = f"struct<id:string,actions:array<{ACTION}>>"
CANDIDATE = f"struct<transferId:string,rules:array<{RULE}>>"
RULE_RESULT = f"struct<rule:{RULE},candidate:{CANDIDATE},matched:boolean>"
ACTION_RESULT = f"struct<action:{ACTION},rule:{RULE},candidate:{CANDIDATE},actionResultStatus:string>"

# The columns of an exported topic: what a Kafka source yields, plus nothing else.
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
LOG_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")

# The four statuses an action result may carry, exactly as written on the wire.
ACTION_STATUSES = ["REJECT", "RETRY", "NOT_APPLICABLE", "FALLBACK"]

# Entry shapes used inside aggregates.
VERDICT_ENTRY = "struct<rule_id:string,matched:boolean,action_ids:array<string>>"
ACTION_ENTRY = "struct<action_id:string,rule_id:string,status:string>"

# Default ids, filled in when a field is absent or null.
UNDEFINED = "undefined"

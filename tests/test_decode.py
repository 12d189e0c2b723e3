"""Validation rules of the decoder on hand-made records.

All payloads below are made up for the test; several are deliberately corrupt.
"""

from datetime import datetime

import pytest

from quorum.sources import split_action_results, split_verdicts
from quorum.sources.decode import decode_verdicts

CAND = '{"transferId":"t1","rules":[{"id":"r1","actions":[{"id":"a1"},{"id":null}]}]}'

# What may follow a whole object; none of it leaves the record valid.
TRAILING = [b" xyz", b"{}", b"}", b",{}", b"]", b"]}", b',{}]} {"', b',{},{}]} {"', b'],"v":[{}', b'],"v":[{},{},{}']

VERDICTS = [
    (b'{"rule":{"id":"r1","actions":[{"id":"a1"}]},"candidate":' + CAND.encode() + b',"matched":true}', None),
    (b'{"rule":{},"candidate":{},"matched":true}', None),
    (b'{"matched":false, "extra":{"x":[1]}, "candidate":{"transferId":"t1"}, "rule":{"id":"r9"}}', None),
    (None, "null_value"),
    (b"\xff\xfe not utf8", "malformed"),
    (b'{"rule":{"id":"r1"}, "candidate":', "malformed"),
    (b'[1, 2]', "malformed"),
    (b'{"rule":{"id":7},"candidate":{},"matched":true}', "malformed"),
    (b'{"rule":{"id":"r1"},"candidate":{"rules":{}},"matched":true}', "malformed"),
    (b'{"rule":{"id":"r1"},"candidate":{},"matched":"true"}', "malformed"),
    (b'{"rule":{"id":"r1"},"candidate":{}}', "missing_field"),
    (b'{"rule":null,"candidate":{},"matched":true}', "missing_field"),
    (b'{"rule":{"id":"r1","actions":[null]},"candidate":{},"matched":true}', "null_element"),
    (b'{"rule":{"id":"r1"},"candidate":{"rules":[null]},"matched":true}', "null_element"),
    (b'{"rule":{"id":5,"actions":[null]},"candidate":{},"matched":true}', "malformed"),
    (b'[{"rule":{},"candidate":{},"matched":true}]', "malformed"),
    (b'{"rule":{},"candidate":{},"matched":true,"x":NaN}', "malformed"),
    (b"{'rule':{},'candidate':{},'matched':true}", "malformed"),
    (b"null", "malformed"),
    (b"", "malformed"),
    *((b'{"rule":{},"candidate":{},"matched":true}' + after, "malformed") for after in TRAILING),
    (b'{"rule":{"\\u0069d":7},"candidate":{},"matched":true}', "malformed"),
    (b'{"rule":{"id" :\n 7},"candidate":{},"matched":true}', "malformed"),
    (b'{"rule":{},"candidate":{"transferId":\t[]},"matched":true}', "malformed"),
    (b'{"rule":{},"candidate":{"rules":[{"actions":[{"id":false}]}]},"matched":true}', "malformed"),
    (b'{"rule":{},"candidate":{"rules":[{"id":"r1"} ,\r\n null]},"matched":true}', "null_element"),
    (b'{"rule":{},"candidate":{"rules":[{"actions":[\n null]}]},"matched":true}', "null_element"),
    (b'{"rule":{"id":"a, null"},"candidate":{"transferId":"say \\"id\\": 5"},"matched":true,"extra":{"id":5}}', None),
    (b'{"rule":{"id":null,"actions":null},"candidate":{"transferId": null},"matched":true}', None),
]

ACTIONS = [
    (b'{"action":{"id":"a1"},"rule":{"id":"r1"},"candidate":{},"actionResultStatus":"RETRY"}', None),
    (b'{"action":{},"rule":{"id":"r1"},"candidate":{},"actionResultStatus":"FALLBACK"}', None),
    (b'{"action":{"id":"a1"},"rule":{"id":"r1"},"candidate":{},"actionResultStatus":"retry"}', "unknown_status"),
    (b'{"action":{"id":"a1"},"rule":{"id":"r1"},"candidate":{},"actionResultStatus":"ACCEPT"}', "unknown_status"),
    (b'{"action":{"id":"a1"},"rule":{"id":"r1"},"candidate":{}}', "missing_field"),
    (b'{"action":{"id":"a1"},"rule":{"id":"r1"},"candidate":{},"actionResultStatus":3}', "malformed"),
    (b'{"action":null,"rule":{"id":"r1"},"candidate":{},"actionResultStatus":"REJECT"}', "missing_field"),
    *((b'{"action":{},"rule":{},"candidate":{},"actionResultStatus":"RETRY"}' + after, "malformed") for after in TRAILING),
    (b'{"action":{"id":{}},"rule":{},"candidate":{},"actionResultStatus":"RETRY"}', "malformed"),
    (b'{"action":{},"rule":{},"candidate":{},"actionResultStatus": null}', "missing_field"),
]


def _log(spark, values, topic):
    rows = [(b"k", v, topic, 0, i, datetime(2026, 3, 2, 0, 0, i), 0) for i, (v, _) in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


@pytest.mark.parametrize("values,split,topic", [(VERDICTS, split_verdicts, "v"),
                                                 (ACTIONS, split_action_results, "a")])
def test_every_record_lands_once_with_its_reason(spark, values, split, topic):
    valid, rejects = split(_log(spark, values, topic))
    got = {r["offset"]: r["reason"] for r in rejects.collect()}
    want = {i: reason for i, (_, reason) in enumerate(values) if reason}
    assert got == want
    assert sorted(r["offset"] for r in valid.collect()) == [i for i, (_, reason) in enumerate(values) if not reason]


def test_defaults_are_filled(spark):
    rows = {r["offset"]: r for r in decode_verdicts(_log(spark, VERDICTS, "v")).collect()}
    empty = rows[1]
    assert empty["transfer_id"] == "undefined"
    assert empty["rule"]["id"] == "undefined" and empty["rule"]["actions"] == []
    assert empty["candidate"]["rules"] == []
    assert [a["id"] for a in rows[0]["candidate"]["rules"][0]["actions"]] == ["a1", None]
    assert rows[2]["rule"]["id"] == "r9" and rows[2]["matched"] is False


def test_plan_parses_each_record_once(spark):
    valid, _ = split_verdicts(_log(spark, VERDICTS, "v"))
    plan = valid._jdf.queryExecution().executedPlan().toString()
    # Two ways to parse, as the branches of one CASE: a record takes one of them.
    assert [branch.count("from_json") for branch in plan.split(" ELSE transform(")] == [1, 1]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

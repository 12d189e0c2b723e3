"""Reports for operators of the jobs, against reference SQL and the replay model."""
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quorum.operators.median import grouped_median
from quorum.plans.inputs import load_logs
from quorum.schemas import LOG_SCHEMA
from quorum.sources.fields import payload_fields
from tests import replay
from tests.conftest import data_dir
from tests.helpers import raw_records, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, spark):
    return request.param, load_logs(spark, data_dir(request.param))


def _replayed(folder, keep=lambda records: records):
    return [replay.load(keep(raw_records(f"{data_dir(folder)}/{table}.parquet")), kind)[0]
            for table, kind in (("verdict_log", "verdict"), ("action_log", "action"))]


def test_fields_of_payloads(spark):
    # Made-up payloads, some of them deliberately broken.
    payloads = [b'{"rule":{"id":"r1","actions":[{"id":"a"},{"id":null},{"id":"b"}]},"matched":true}',
                b' {"rule" : {"id":7, "id":"r2"}, "Matched":1e999, "":{"x":[[]]}}', b'{"n":' + b"9" * 5000 + b'}',
                b'{"\\ud800":false}', b'[{"a":1}]', b'{"a":NaN}', b'{"a":1} {}', b"\xff", b"", None]
    rows = [(None, value, "v", 0, i, datetime(2026, 3, 2, 0, 0, i), 0) for i, value in enumerate(payloads)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r[1:3]: (*r[3:5], r[5].second, r[6].second) for r in rows_of(payload_fields(log, log.limit(0)))}
    assert got == {
        ("rule", "object"): (True, 2, 0, 1), ("rule.id", "string"): (True, 2, 0, 1), ("rule.actions", "array"): (True, 1, 0, 0),
        ("rule.actions[]", "object"): (True, 1, 0, 0), ("rule.actions[].id", "string"): (True, 1, 0, 0),
        ("rule.actions[].id", "null"): (True, 1, 0, 0), ("matched", "boolean"): (True, 1, 0, 0), ("Matched", "number"): (False, 1, 1, 1),
        ("", "object"): (False, 1, 1, 1), (".x", "array"): (False, 1, 1, 1), (".x[]", "array"): (False, 1, 1, 1),
        ("n", "number"): (False, 1, 2, 2), ("?", "boolean"): (False, 1, 3, 3)}


def test_median_of_a_hot_group(spark):
    rows = spark.range(1001).select(F.lit(None).cast("string").alias("k"), (F.col("id") * 7.5).alias("v")).unionByName(
        spark.createDataFrame([("a", 1.0), ("a", 4.0), ("a", 4.0), ("a", 100.0), ("b", -3.0), ("b", None)], "k string, v double"))
    assert sorted(rows_of(grouped_median(rows, ["k"], "v", "m")), key=str) == [("a", 4.0), ("b", -3.0), (None, 3750.0)]

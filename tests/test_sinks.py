"""Written logs read back exactly: the rule-aggregate and completed-aggregate logs, and
the republished verdict topic (one output partition per transfer, in arrival order)."""

import json

from pyspark.sql import functions as F

from quorum.plans import reports
from quorum.plans.actions import complete_actions
from quorum.plans.inputs import load_logs
from quorum.plans.rules import complete_rules
from quorum.session import fresh_work_dir
from quorum.sources.logs import write_json_log
from tests.conftest import data_dir


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_verdicts_parse_back_to_the_decoded_records(spark):
    logs = load_logs(spark, data_dir("odd"))
    path = f"{fresh_work_dir(spark, 'publish-test')}/verdicts"
    write_json_log(reports.publish_results(logs.verdicts), path)
    written = (spark.read.schema("key string, value string, topic string, source_partition int, source_offset bigint")
               .json(path).withColumn("file", F.input_file_name()))
    decoded = {(r["partition"], r["offset"]): r for r in logs.verdicts.collect()}
    rows = written.collect()
    assert len(rows) == len(decoded)
    files_of, offsets_in_file = {}, {}
    for r in rows:
        d = decoded[(r["source_partition"], r["source_offset"])]
        assert r["key"] == d["transfer_id"]
        assert json.loads(r["value"]) == {"rule": d["rule"].asDict(recursive=True),
                                          "candidate": d["candidate"].asDict(recursive=True),
                                          "matched": d["matched"]}
        files_of.setdefault(r["key"], set()).add(r["file"])
    assert all(len(files) == 1 for files in files_of.values())
    # Within a file, each transfer's records appear in arrival order.
    per_file = {}
    for r in written.select("file", "key", "source_offset", "source_partition",
                            F.monotonically_increasing_id().alias("pos")).collect():
        per_file.setdefault((r["file"], r["key"]), []).append((r["pos"], r["source_offset"], r["source_partition"]))
    for seq in per_file.values():
        seq.sort()
        assert [s[1:] for s in seq] == sorted(s[1:] for s in seq)

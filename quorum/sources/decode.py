"""Decoding and validation of the two topics.

Every record lands in exactly one place: a typed row of the decoded topic, or a reject
row with the first reason that applies (in this order):

* ``null_value``     - the value is null (a tombstone);
* ``malformed``      - not UTF-8, not parseable JSON, not one object, or a field of the
  wrong JSON type;
* ``missing_field``  - a required field is absent or null;
* ``null_element``   - a null inside a ``rules`` or ``actions`` list;
* ``unknown_status`` - an action status other than the four known ones, exactly spelled.

Parsing stays in the JVM: ``from_json`` with a corrupt-record column catches syntax
errors and wrong container or boolean types. Unless a record's text shows that every leaf
is a string or null, leaves are parsed as VARIANT, so a number or object where a string
belongs is caught too (``from_json`` would otherwise turn it into text). An explicit JSON null is treated like an absent field, unknown fields
are ignored and defaults are filled: ids ``"undefined"``, lists empty, action id null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.schemas import ACTION_STATUSES, UNDEFINED
from quorum.session import keep

# Parse shapes: the wire types with every string leaf read as VARIANT, plus the column
# that receives the text of a record the parser rejects.
_RULE_RAW = "struct<id:variant,actions:array<struct<id:variant>>>"
_CANDIDATE_RAW = f"struct<transferId:variant,rules:array<{_RULE_RAW}>>"
VERDICT_PARSE = f"struct<rule:{_RULE_RAW},candidate:{_CANDIDATE_RAW},matched:boolean>"
ACTION_PARSE = (f"struct<action:struct<id:variant>,rule:{_RULE_RAW},candidate:{_CANDIDATE_RAW},"
                "actionResultStatus:variant>")
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}


def _bad(x: str) -> str:
    """SQL: a present leaf that is neither a string nor a JSON null."""
    return f"({x} IS NOT NULL AND schema_of_variant({x}) NOT IN ('STRING', 'VOID'))"


def _rule_bad(r: str, a: str) -> str:
    return f"({_bad(r + '.id')} OR coalesce(exists({r}.actions, {a} -> {a} IS NOT NULL AND {_bad(a + '.id')}), false))"


def _rule_null_element(r: str, a: str) -> str:
    return f"coalesce(exists({r}.actions, {a} -> {a} IS NULL), false)"


def _candidate_bad(c: str) -> str:
    return (f"({_bad(c + '.transferId')} OR coalesce(exists({c}.rules, cr -> cr IS NOT NULL AND "
            f"{_rule_bad('cr', 'ca')}), false))")


def _candidate_null_element(c: str) -> str:
    return f"coalesce(exists({c}.rules, cr -> cr IS NULL OR {_rule_null_element('cr', 'ca')}), false)"


def _str(x: str) -> str:
    """SQL: the text of a VARIANT leaf already known to be a string or null."""
    return f"variant_get({x}, '$', 'string')"


def _plain(x: str) -> str:
    """SQL: the text of a leaf that was parsed as a string."""
    return x


def _typed_rule(r: str, text: Callable[[str], str]) -> str:
    actions = f"{r}.actions" if text is _plain else f"transform({r}.actions, ta -> named_struct('id', {text('ta.id')}))"
    return f"named_struct('id', coalesce({text(r + '.id')}, '{UNDEFINED}'), 'actions', coalesce({actions}, array()))"


def _typed_candidate(c: str, text: Callable[[str], str]) -> str:
    return (f"named_struct('transferId', coalesce({text(c + '.transferId')}, '{UNDEFINED}'), 'rules', "
            f"coalesce(transform({c}.rules, tr -> {_typed_rule('tr', text)}), array()))")


def _needs_checks(json: str) -> str:
    """SQL: by its text, a record may hold a leaf that is no string, or a null in a list.

    That is so if a leaf's name stands before anything but a string or null, if a null follows a bracket or comma, or if
    there is a backslash, since names may be written with escapes. Each pattern starts with fixed text, which is found quickly.
    """
    leaves = [rf"""{json} RLIKE r'"{name}"\s*+:\s*+(?!null)[^"]'""" for name in ("id", "transferId", "actionResultStatus")]
    return " OR ".join([rf"contains({json}, r'\')", *leaves, rf"(contains({json}, 'null') AND {json} RLIKE r'[\[,]\s*+null')"])


def _decoded(shape: str, reason_sql: Callable[[Callable], str], fields_sql: Callable[[Callable], str]) -> Column:
    """One struct per record: ``reason`` (null when valid) and the typed fields.

    Most records show by their text that every leaf is a string or null. They are parsed with string leaves, which
    is several times faster than looking at the type of each.
    """
    checked = _decoded_sql(shape, reason_sql(_str), fields_sql(_str), _str)
    plain = _decoded_sql(shape.replace("variant", "string"), reason_sql(_plain), fields_sql(_plain), _plain)
    return F.expr(f"CASE WHEN NOT ({_needs_checks('cast(value AS string)')}) THEN {plain} ELSE {checked} END")


def _decoded_sql(shape: str, reason_sql: str, fields_sql: str, text: Callable[[str], str]) -> str:
    """SQL: a record parsed, judged and typed.

    The parse is bound once to the lambda variable ``p``; the optimizer cannot copy it
    into several predicates, so each record is parsed exactly once.

    The parser stops after the first JSON value, so the record is parsed between two marks that carry
    its own hash. Text that closes the list early or opens another one loses a mark.
    """
    options = ", ".join(f"'{k}', '{v}'" for k, v in _PARSE_OPTIONS.items())
    mark = """'{"rule":{"id":"', xxhash64(value), '"}}'"""
    marked = " AND ".join(f"{text(f'w.v[{i}].rule.id')} = cast(xxhash64(value) AS string)" for i in (0, 2))
    return f"""
        transform(transform(array(from_json(concat('{{"v":[', {mark}, ',', cast(value AS string), ',', {mark}, ']}}'),
                                            'struct<v:array<{shape}>,_corrupt:string>', map({options}))),
                            w -> CASE WHEN w._corrupt IS NULL AND size(w.v) = 3 AND {marked} THEN w.v[1] END),
          p -> transform(array({reason_sql}), reason ->
            named_struct('reason', reason, 'd', CASE WHEN reason IS NULL THEN {fields_sql} END))[0])[0]"""


def _mistyped(text: Callable[[str], str], *tests: str) -> str:
    """SQL: the record isn't UTF-8 or wasn't parsed, or (where leaves may have any type) one of ``tests`` holds."""
    return " OR ".join(["NOT is_valid_utf8(cast(value AS string))", "p IS NULL", *(() if text is _plain else tests)])


def _null_element(text: Callable[[str], str]) -> str:
    if text is _plain:
        return "false"
    return f"{_rule_null_element('p.rule', 'ra')} OR {_candidate_null_element('p.candidate')}"


def _verdict_reason(text: Callable[[str], str]) -> str:
    return f"""CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN {_mistyped(text, _rule_bad('p.rule', 'ra'), _candidate_bad('p.candidate'))} THEN 'malformed'
        WHEN p.rule IS NULL OR p.candidate IS NULL OR p.matched IS NULL THEN 'missing_field'
        WHEN {_null_element(text)} THEN 'null_element'
        END"""


def _action_reason(text: Callable[[str], str]) -> str:
    statuses = ", ".join(f"'{s}'" for s in ACTION_STATUSES)
    tests = (_bad("p.action.id"), _bad("p.actionResultStatus"), _rule_bad("p.rule", "ra"), _candidate_bad("p.candidate"))
    return f"""CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN {_mistyped(text, *tests)} THEN 'malformed'
        WHEN p.action IS NULL OR p.rule IS NULL OR p.candidate IS NULL
             OR {text('p.actionResultStatus')} IS NULL THEN 'missing_field'
        WHEN {_null_element(text)} THEN 'null_element'
        WHEN {text('p.actionResultStatus')} NOT IN ({statuses}) THEN 'unknown_status'
        END"""


def _verdict_fields(text: Callable[[str], str]) -> str:
    return (f"named_struct('candidate', {_typed_candidate('p.candidate', text)}, "
            f"'rule', {_typed_rule('p.rule', text)}, 'matched', p.matched)")


def _action_fields(text: Callable[[str], str]) -> str:
    return (f"named_struct('candidate', {_typed_candidate('p.candidate', text)}, "
            f"'rule', {_typed_rule('p.rule', text)}, 'action_id', {text('p.action.id')}, "
            f"'status', {text('p.actionResultStatus')})")


def _envelope() -> list[Column]:
    return [F.col("partition"), F.col("offset"), F.col("timestamp").alias("ts"), F.col("record_key"),
            F.col("topic")]


def _split(raw: DataFrame, decoded_record: Column) -> tuple[DataFrame, DataFrame]:
    # Rows are routed with explode over a 0-or-1 element array instead of a filter: a
    # filter would be pushed below the parse and repeat it inside the predicate.
    decoded = raw.select("key", "value", "topic", "partition", "offset", "timestamp",
                         decoded_record.alias("o"))
    # Keep only what the outputs need: the raw value of rejected records, the key as text.
    checked = decoded.select(F.when(F.col("o.reason").isNotNull(), F.col("value")).alias("value"),
                             F.col("key").cast("string").alias("record_key"),
                             "topic", "partition", "offset", "timestamp", "o")
    if not raw.isStreaming:
        # A job reads the decoded topic from several branches (valid rows, rejects, each
        # side of a scan); column pruning gives each branch its own subtree, so without
        # this every branch would parse the JSON again. Blocks spill to disk and are
        # recomputed from the scan if an executor is lost.
        checked = keep(checked)
    valid = checked.select(*_envelope(), F.explode(F.filter(F.array("o"), lambda o: o.reason.isNull())).alias("o"))
    rejects = checked.select("topic", "partition", "offset", "value",
                             F.explode(F.filter(F.array("o"), lambda o: o.reason.isNotNull())).alias("o"))
    return valid, rejects.select("topic", "partition", "offset", "value", F.col("o.reason").alias("reason"))


def split_verdicts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a verdict log into (decoded verdicts, rejects)."""
    valid, rejects = _split(raw, _decoded(VERDICT_PARSE, _verdict_reason, _verdict_fields))
    valid = valid.select("partition", "offset", "ts", "record_key",
                         F.col("o.d.candidate.transferId").alias("transfer_id"),
                         F.col("o.d.rule").alias("rule"), F.col("o.d.candidate").alias("candidate"),
                         F.col("o.d.matched").alias("matched"), "topic")
    return valid, rejects


def split_action_results(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an action-result log into (decoded action results, rejects)."""
    valid, rejects = _split(raw, _decoded(ACTION_PARSE, _action_reason, _action_fields))
    valid = valid.select("partition", "offset", "ts", "record_key",
                         F.col("o.d.candidate.transferId").alias("transfer_id"),
                         F.col("o.d.action_id").alias("action_id"), F.col("o.d.rule").alias("rule"),
                         F.col("o.d.candidate").alias("candidate"), F.col("o.d.status").alias("status"),
                         "topic")
    return valid, rejects


VERDICT_COLUMNS = ["partition", "offset", "ts", "record_key", "transfer_id", "rule", "candidate", "matched"]
ACTION_COLUMNS = ["partition", "offset", "ts", "record_key", "transfer_id", "action_id", "rule", "candidate",
                  "status"]


def decode_verdicts(raw: DataFrame) -> DataFrame:
    """Every valid verdict record as a typed row (defaults filled); see module notes.

    The jobs work on the frames of :func:`split_verdicts`, which also carry ``topic``."""
    return split_verdicts(raw)[0].select(*VERDICT_COLUMNS)


def decode_action_results(raw: DataFrame) -> DataFrame:
    """Every valid action-result record as a typed row (defaults filled)."""
    return split_action_results(raw)[0].select(*ACTION_COLUMNS)


def quarantine(verdict_raw: DataFrame, action_raw: DataFrame) -> DataFrame:
    """Every record of either topic that fails validation, with its first reason."""
    return split_verdicts(verdict_raw)[1].unionByName(split_action_results(action_raw)[1])


# Reference SQL (DuckDB) for decoding, used by tests as an independent oracle. Each is
# the body of a CTE over the raw topic table and yields every record with ``reason``
# (null when valid) and the flattened fields of valid records.

def _sql_bad(path: str, allowed: str) -> str:
    return f"coalesce(json_type(js, '{path}'), 'NULL') NOT IN ({allowed}, 'NULL')"


_SQL_RULE_LIST_BAD = """coalesce(list_bool_or([json_type(x) NOT IN ('OBJECT', 'NULL')
        OR (json_type(x) = 'OBJECT' AND (coalesce(json_type(x, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
            OR coalesce(json_type(x, '$.actions'), 'NULL') NOT IN ('ARRAY', 'NULL')
            OR coalesce(list_bool_or([json_type(y) NOT IN ('OBJECT', 'NULL')
                 OR (json_type(y) = 'OBJECT' AND coalesce(json_type(y, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL'))
                 for y in json_extract(x, '$.actions[*]')]), false)))
        for x in json_extract(js, '$.candidate.rules[*]')]), false)"""

_SQL_OWN_ACTIONS_BAD = """coalesce(list_bool_or([json_type(y) NOT IN ('OBJECT', 'NULL')
        OR (json_type(y) = 'OBJECT' AND coalesce(json_type(y, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL'))
        for y in json_extract(js, '$.rule.actions[*]')]), false)"""

_SQL_NULL_ELEMENTS = """(coalesce(list_contains([json_type(y) for y in json_extract(js, '$.rule.actions[*]')], 'NULL'), false)
        OR coalesce(list_bool_or([json_type(x) = 'NULL'
             OR coalesce(list_contains([json_type(y) for y in json_extract(x, '$.actions[*]')], 'NULL'), false)
             for x in json_extract(js, '$.candidate.rules[*]')]), false))"""

_SQL_COMMON_BAD = f"""{_sql_bad('$.rule', "'OBJECT'")} OR {_sql_bad('$.rule.id', "'VARCHAR'")}
        OR {_sql_bad('$.rule.actions', "'ARRAY'")} OR {_SQL_OWN_ACTIONS_BAD}
        OR {_sql_bad('$.candidate', "'OBJECT'")} OR {_sql_bad('$.candidate.transferId', "'VARCHAR'")}
        OR {_sql_bad('$.candidate.rules', "'ARRAY'")} OR {_SQL_RULE_LIST_BAD}"""

_SQL_FIELDS = """coalesce(json_extract_string(js, '$.candidate.transferId'), 'undefined') AS transfer_id,
    coalesce(json_extract_string(js, '$.rule.id'), 'undefined') AS rule_id,
    coalesce([json_extract_string(y, '$.id') for y in json_extract(js, '$.rule.actions[*]')], []) AS action_ids,
    coalesce([coalesce(json_extract_string(x, '$.id'), 'undefined') for x in json_extract(js, '$.candidate.rules[*]')],
             []) AS declared_rule_ids"""

VERDICT_CHECKS_SQL = f"""
  SELECT key, value, topic, "partition", "offset", "timestamp",
    CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS record_key,
    CASE WHEN value IS NULL THEN 'null_value'
      WHEN js IS NULL THEN 'malformed'
      WHEN {_SQL_COMMON_BAD} OR {_sql_bad('$.matched', "'BOOLEAN'")} THEN 'malformed'
      WHEN coalesce(json_type(js, '$.rule'), 'NULL') = 'NULL' OR coalesce(json_type(js, '$.candidate'), 'NULL') = 'NULL'
           OR coalesce(json_type(js, '$.matched'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN {_SQL_NULL_ELEMENTS} THEN 'null_element'
    END AS reason,
    {_SQL_FIELDS},
    CAST(json_extract(js, '$.matched') AS BOOLEAN) AS matched
  FROM (SELECT *, CASE WHEN s IS NULL THEN NULL WHEN NOT json_valid(s) THEN NULL
                        WHEN json_type(s) = 'OBJECT' THEN s END AS js
        FROM (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM verdict_log))"""

ACTION_CHECKS_SQL = f"""
  SELECT key, value, topic, "partition", "offset", "timestamp",
    CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS record_key,
    CASE WHEN value IS NULL THEN 'null_value'
      WHEN js IS NULL THEN 'malformed'
      WHEN {_SQL_COMMON_BAD} OR {_sql_bad('$.action', "'OBJECT'")} OR {_sql_bad('$.action.id', "'VARCHAR'")}
           OR {_sql_bad('$.actionResultStatus', "'VARCHAR'")} THEN 'malformed'
      WHEN coalesce(json_type(js, '$.action'), 'NULL') = 'NULL' OR coalesce(json_type(js, '$.rule'), 'NULL') = 'NULL'
           OR coalesce(json_type(js, '$.candidate'), 'NULL') = 'NULL'
           OR coalesce(json_type(js, '$.actionResultStatus'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN {_SQL_NULL_ELEMENTS} THEN 'null_element'
      WHEN json_extract_string(js, '$.actionResultStatus') NOT IN ('REJECT', 'RETRY', 'NOT_APPLICABLE', 'FALLBACK')
           THEN 'unknown_status'
    END AS reason,
    {_SQL_FIELDS},
    json_extract_string(js, '$.action.id') AS action_id,
    json_extract_string(js, '$.actionResultStatus') AS status
  FROM (SELECT *, CASE WHEN s IS NULL THEN NULL WHEN NOT json_valid(s) THEN NULL
                        WHEN json_type(s) = 'OBJECT' THEN s END AS js
        FROM (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM action_log))"""


def with_checked_logs(query: str) -> str:
    """Prefix a DuckDB query with the CTEs ``vchk``/``achk`` (every record, checked) and
    ``verdicts``/``actions`` (valid records only)."""
    return (f"WITH vchk AS ({VERDICT_CHECKS_SQL}), achk AS ({ACTION_CHECKS_SQL}), "
            "verdicts AS (SELECT * FROM vchk WHERE reason IS NULL), "
            "actions AS (SELECT * FROM achk WHERE reason IS NULL) " + query)


# Every record that fails validation, with its reason.
QUARANTINE_REJECTS_SQL = with_checked_logs("""
SELECT topic, "partition", "offset", value, reason FROM vchk WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", value, reason FROM achk WHERE reason IS NOT NULL""")


def compose_checked_sql(ctes: str, query: str) -> str:
    """A full DuckDB query: the checked-log CTEs, then ``ctes`` (each starting with a
    comma), then ``query``."""
    head = with_checked_logs("")
    return f"{head}\n{ctes}\n{query}"

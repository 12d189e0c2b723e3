"""Which fields producers really send, whatever the decoder makes of them."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quorum.schemas import ACTION_RESULT, RULE_RESULT

# Ship this module's functions to the Python workers by value: they may not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def field_types(value: bytes | None) -> set[tuple[str, str]]:
    """Path and JSON type of every value inside one JSON object; empty for anything else.

    Names are joined with dots, and ``[]`` stands for the elements of a list. Of a repeated name the last value counts.
    Objects nested too deeply for the parser are left out, and half surrogates in names become question marks.
    """
    if value is None:
        return set()
    try:
        whole = json.loads(value.decode("utf-8"), parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return set()
    found, inside = set(), [(None, whole)] if isinstance(whole, dict) else []
    while inside:
        path, parent = inside.pop()
        if isinstance(parent, dict):
            children = [(name if path is None else f"{path}.{name}", child) for name, child in parent.items()]
        else:
            children = [(f"{path}[]", child) for child in parent]
        found.update((place.encode("utf-8", "replace").decode("utf-8"), JSON_TYPES[type(child)]) for place, child in children)
        inside.extend((place, child) for place, child in children if isinstance(child, (dict, list)))
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[tuple, list[int]] = {}
        for topic, value, us in batch.itertuples(index=False):
            for path, json_type in field_types(value):
                seen = counts.setdefault((topic, path, json_type), [0, us, us])
                seen[:] = seen[0] + 1, min(seen[1], us), max(seen[2], us)
        yield pd.DataFrame([(*key, *seen) for key, seen in counts.items()], columns=["topic", "path", "json_type", "records", "first_us", "last_us"])


def _paths(of: DataType, path: str = "") -> list[str]:
    """The paths of a record type, written as :func:`field_types` writes them."""
    if isinstance(of, ArrayType):
        return [f"{path}[]", *_paths(of.elementType, f"{path}[]")]
    if not isinstance(of, StructType):
        return []
    places = [(f"{path}.{field.name}" if path else field.name, field.dataType) for field in of]
    return [p for place, inner in places for p in (place, *_paths(inner, place))]


def payload_fields(verdict_log: DataFrame, action_log: DataFrame) -> DataFrame:
    """Every field sent in either topic, by path and JSON type: in how many records, since when and until when.

    Records that the decoder rejects count too, as long as they hold one JSON object. ``known`` tells whether the
    topic's record type has the path, so new and misspelt fields stand out before they break decoding. Each task sends
    on only its counts.
    """
    def of(log: DataFrame, record_type: str) -> DataFrame:
        known = _paths(DataType.fromDDL(record_type))
        found = log.select("topic", "value", F.unix_micros("timestamp").alias("us")).mapInPandas(
            _count_fields, "topic string, path string, json_type string, records bigint, first_us bigint, last_us bigint")
        return found.withColumn("known", F.col("path").isin(known))

    return (of(verdict_log, RULE_RESULT).unionByName(of(action_log, ACTION_RESULT)).groupBy("topic", "path", "json_type")
            .agg(F.max("known").alias("known"), F.sum("records").alias("records"), F.timestamp_micros(F.min("first_us")).alias("first_ts"),
                 F.timestamp_micros(F.max("last_us")).alias("last_ts")))

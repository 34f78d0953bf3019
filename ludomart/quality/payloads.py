"""Schema profiling of the payloads that clients actually send."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions import json_values, aliased_columns, plain_json

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def profile_payload_fields(log: DataFrame) -> DataFrame:
    """Return the event count and first and last received times per event name, field path and JSON type.

    Nested objects are traversed, but arrays are not. A payload that is not a JSON object gets the path
    ``''`` and the type ``unreadable``. Payloads are pre-aggregated by JSON skeleton, which has low
    cardinality, so only skeletons are parsed and flattened. For duplicate keys, the last value is used.
    """
    rollup_columns = aliased_columns(
        events="sum(events)",
        first_received="min(first_received)",
        last_received="max(last_received)",
    )
    skeleton_stats = log.groupBy(
        "event_name", *aliased_columns(skeleton=plain_json.skeleton("parameters"))
    ).agg(
        *aliased_columns(
            events="count(*)",
            first_received="min(received_at)",
            last_received="max(received_at)",
        )
    )
    schema_stats = (
        json_values.with_parsed_json(skeleton_stats, document="skeleton")
        .groupBy(
            "event_name",
            *aliased_columns(example="IF(document IS NULL, NULL, skeleton)"),
        )
        .agg(*rollup_columns)
    )
    return (
        schema_stats.select("*", F.inline(_extract_field_types("example")))
        .groupBy("event_name", "path", "json_type")
        .agg(*rollup_columns)
    )


def _extract_field_types(column: str) -> Column:
    """Extract a JSON object's distinct paths and types at any depth in one traversal; null is ``unreadable``."""

    def collect_field_types(json_string: str | None) -> list[tuple[str, str]]:
        if json_string is None:
            return [("", "unreadable")]
        field_types = set()
        stack = [("", json.loads(json_string, parse_int=float))]
        while stack:
            prefix, json_object = stack.pop()
            for key, value in json_object.items():
                path = prefix + key.encode(errors="replace").decode()
                field_types.add((path, _JSON_TYPES[type(value)]))
                if isinstance(value, dict):
                    stack.append((f"{path}.", value))
        return list(field_types)

    @F.arrow_udf("array<struct<path: string, json_type: string>>")
    def field_types_udf(json_strings: pa.Array) -> pa.Array:
        return_type = pa.list_(
            pa.struct({"path": pa.string(), "json_type": pa.string()})
        )
        return pa.array(
            [
                collect_field_types(json_string)
                for json_string in json_strings.to_pylist()
            ],
            return_type,
        )

    return field_types_udf(column)

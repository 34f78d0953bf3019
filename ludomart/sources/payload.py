"""Extract typed columns from an event's JSON payload."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ludomart.functions import json_values, plain_json
from ludomart.functions.measures import is_event_in


class FieldType(NamedTuple):
    """A value type, with its extractor for arbitrary payloads and its format for the plain JSON fast path."""

    read: Callable[[str, str], str]
    form: plain_json.ValueFormat


TEXT = FieldType(json_values.text, plain_json.TEXT)
INTEGER = FieldType(json_values.integer, plain_json.INTEGER)
MONEY = FieldType(json_values.money, plain_json.MONEY)
TEXT_LIST = FieldType(json_values.text_list, plain_json.TEXT_LIST)
BOOLEAN_LIST = FieldType(json_values.boolean_list, plain_json.BOOLEAN_LIST)

ANY_EVENT = "true"


class PayloadField(NamedTuple):
    """A payload field's output column, JSON path, type, and a predicate matching the events that send it."""

    column: str
    path: str
    kind: FieldType
    sent_by: str = ANY_EVENT


PAYLOAD_FIELDS = (
    PayloadField("platform", "platform", TEXT),
    PayloadField("country", "country", TEXT),
    PayloadField(
        "utm_campaign", "get_request.utm_campaign", TEXT, is_event_in("registered")
    ),
    PayloadField("no_jokers", "ab_tests.no_jokers", TEXT, is_event_in("registered")),
    PayloadField("step", "step", TEXT, is_event_in("tutorial")),
    PayloadField("result", "result", TEXT, is_event_in("battle_finish")),
    PayloadField(
        "item_id",
        "id",
        TEXT,
        is_event_in("heroine_upgrade", "scene_unlock", "new_photo", "new_video"),
    ),
    PayloadField(
        "amount", "amount", MONEY, is_event_in("payment_started", "payment_completed")
    ),
    PayloadField("final_level", "final_level", INTEGER, is_event_in("heroine_upgrade")),
    PayloadField("heroines", "heroines", TEXT_LIST, is_event_in("battle_start")),
    PayloadField(
        "round_results", "round_results", BOOLEAN_LIST, is_event_in("battle_finish")
    ),
)

EVENT_COLUMNS = ("event_id", "user_id", "event_time", "event_name", "app_version")

_TOP_LEVEL_FORMS = {
    field.path: field.kind.form for field in PAYLOAD_FIELDS if "." not in field.path
}
IS_PLAIN = plain_json.is_plain_json("parameters", _TOP_LEVEL_FORMS)


def parse_log(log_df: DataFrame) -> DataFrame:
    """Extract every payload field from every row in a single parse, regardless of event name.

    Use this for stored tables: a refresh parses the log once and all marts read the typed columns.
    ``payload_ok`` distinguishes a malformed payload from a valid one with missing fields.
    """
    return _with_parsed_payloads(log_df, {ANY_EVENT: "all"}).selectExpr(
        *EVENT_COLUMNS,
        "plain_all <=> true OR document_all IS NOT NULL AS payload_ok",
        *(_field_expr(field, "all") for field in PAYLOAD_FIELDS),
    )


def with_payload_fields(log_df: DataFrame) -> DataFrame:
    """Add a column for each payload field, populated only for the events that send it.

    Use this for direct queries. Each event group is parsed separately, and Catalyst prunes the
    parse unless one of its fields is used: a revenue report parses only payments, and a user
    count does not read the payload column at all.
    """
    suffix_by_predicate = {field.sent_by: field.column for field in PAYLOAD_FIELDS}
    field_exprs = (
        _field_expr(field, suffix_by_predicate[field.sent_by])
        for field in PAYLOAD_FIELDS
    )
    return _with_parsed_payloads(log_df, suffix_by_predicate).selectExpr(
        *log_df.columns, *field_exprs
    )


def _with_parsed_payloads(
    log_df: DataFrame, suffix_by_predicate: Mapping[str, str]
) -> DataFrame:
    """For each event group, add a ``plain_<suffix>`` fast-path flag and a parsed ``document_<suffix>`` fallback."""
    is_plain_exprs = (
        f"IF({predicate}, {IS_PLAIN}, NULL) AS plain_{suffix}"
        for predicate, suffix in suffix_by_predicate.items()
    )
    quoted_payload = json_values.quote_numbers("parameters")
    fallback_exprs = {
        f"document_{suffix}": f"IF(NOT plain_{suffix}, {quoted_payload}, NULL)"
        for suffix in suffix_by_predicate.values()
    }
    return json_values.with_parsed_json(
        log_df.selectExpr("*", *is_plain_exprs), **fallback_exprs
    )


def _field_expr(field: PayloadField, suffix: str) -> str:
    fast_path_expr = (
        plain_json.value("parameters", field.path, field.kind.form)
        if field.path in _TOP_LEVEL_FORMS
        else "NULL"
    )
    return f"IF(plain_{suffix}, {fast_path_expr}, {field.kind.read(f'document_{suffix}', field.path)}) AS {field.column}"

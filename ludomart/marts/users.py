"""User dimension table: each player's install time and dashboard attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import date_of
from ludomart.scope import DEFAULT_SCOPE, Scope

# Attributes used as dashboard filters.
DIMENSIONS = ("utm_campaign", "platform", "country", "app_version")

# Mappings from attribute name to source event column.
MODE_ATTRIBUTES = {"platform": "platform", "country": "country"}
REGISTRATION_ATTRIBUTES = {
    "utm_campaign": "utm_campaign",
    "ab_jockers": "no_jokers",
    "app_version": "app_version",
}
ATTRIBUTES = (*MODE_ATTRIBUTES, *REGISTRATION_ATTRIBUTES)

_ATTRIBUTE_DEFAULTS = dict.fromkeys(ATTRIBUTES, "other") | {"app_version": ""}
_VALUE_COUNT_KEYS = ("user_id", "attribute", "value", "registered_at")


def user_data(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return one row per user in scope with ``install_time`` (the first event time) and ``attributes``.

    Platform and country are the user's most frequent values, with ties broken by the smallest value.
    Campaign, test arm and version are the first non-null values from registration events. Null or empty
    values default to ``other``, except the version, which is empty for users who never registered.
    """
    return resolve_user_attributes(
        count_attribute_values(events, scope, attributes), attributes
    )


def count_attribute_values(
    events: DataFrame, scope: Scope, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the count and first occurrence of each attribute value per user.

    Counting values as rows keeps the aggregation in Spark's fast fixed-width hash table, whereas
    ``mode`` would hold a map per user.
    """

    def build_struct(name: str, value: str, registered_at: str) -> str:
        return f"struct({ATTRIBUTES.index(name)} AS attribute, {value} AS value, {registered_at} AS registered_at)"

    null_timestamp = "CAST(NULL AS TIMESTAMP_NTZ)"
    mode_structs = [
        build_struct(name, MODE_ATTRIBUTES[name], null_timestamp)
        for name in attributes
        if name in MODE_ATTRIBUTES
    ]
    registration_structs = [
        build_struct(name, REGISTRATION_ATTRIBUTES[name], "event_time")
        for name in attributes
        if name in REGISTRATION_ATTRIBUTES
    ]
    attribute_array = (
        f"IF(event_name = 'registered', array({', '.join(mode_structs + registration_structs)}), "
        f"array({', '.join(mode_structs)}))"
    )
    return (
        scope.apply(events)
        .selectExpr(
            "user_id", "event_time", "event_id", f"inline_outer({attribute_array})"
        )
        .groupBy(*_VALUE_COUNT_KEYS)
        .agg(
            *aliased_columns(
                votes="count(*)", first_time="min(event_time)", first_id="min(event_id)"
            )
        )
    )


def resolve_user_attributes(
    value_counts: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Build the user table from the output of :func:`count_attribute_values`."""

    def build_attribute_expr(name: str) -> str:
        sort_keys = "-votes" if name in MODE_ATTRIBUTES else "registered_at, first_id"
        is_candidate = f"attribute = {ATTRIBUTES.index(name)} AND value IS NOT NULL"
        return value_or_default(
            name, f"min(IF({is_candidate}, struct({sort_keys}, value), NULL)).value"
        )

    attribute_exprs = {name: build_attribute_expr(name) for name in attributes}
    return value_counts.groupBy("user_id").agg(
        *aliased_columns(install_time="min(first_time)", **attribute_exprs)
    )


def value_or_default(attribute: str, value: str) -> str:
    """Return a SQL expression that replaces a null or empty ``value`` with the attribute's dashboard default."""
    return f"IF({value} != '', {value}, '{_ATTRIBUTE_DEFAULTS[attribute]}')"


def select_user_profiles(users: DataFrame) -> DataFrame:
    """Select each user's ``install_date`` and dashboard dimensions."""
    return users.selectExpr(
        "user_id", f"{date_of('install_time')} AS install_date", *DIMENSIONS
    )


def registered(users: DataFrame) -> DataFrame:
    """Filter to users who registered with a non-empty app version.

    The daily, tutorial, upgrade and battle outcome marts apply the version filter per user rather
    than per event: they include all of these users' events in the time window, from any client.
    """
    return users.filter("app_version != ''")

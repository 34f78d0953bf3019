"""Streaming tables with one row per player.

Each table is a single streaming aggregation based on event time rather than arrival time.
Micro-batches are pre-aggregated per user on the map side, and only the users in each batch are upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_WIN, REVENUE, count_of
from ludomart.marts.users import (
    REGISTRATION_ATTRIBUTES,
    MODE_ATTRIBUTES,
    value_or_default,
)
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.streaming.sink import Sink, make_upsert_writer

LIVE_USERS_TABLE = "live_user_data"
PROGRESS_TABLE = "live_player_progress"


def follow_user_data(
    events: DataFrame, sink: Sink, scope: Scope = DEFAULT_SCOPE
) -> StreamingQuery:
    """Maintain the user table. Late-arriving events can change a user's install time or attributes."""

    def first_registration_value_expr(column: str) -> str:
        has_registration_value = f"event_name = 'registered' AND {column} IS NOT NULL"
        return f"min_by({column}, IF({has_registration_value}, struct(event_time, event_id), NULL))"

    agg_exprs = {
        name: f"mode({column}, true)" for name, column in MODE_ATTRIBUTES.items()
    }
    agg_exprs |= {
        name: first_registration_value_expr(column)
        for name, column in REGISTRATION_ATTRIBUTES.items()
    }
    attributes = {
        name: value_or_default(name, expr) for name, expr in agg_exprs.items()
    }
    users = (
        scope.apply(events)
        .groupBy("user_id")
        .agg(*aliased_columns(install_time="min(event_time)", **attributes))
    )
    return sink.start(
        LIVE_USERS_TABLE, users, {LIVE_USERS_TABLE: make_upsert_writer("user_id")}
    )


def follow_player_progress(
    events: DataFrame, sink: Sink, scope: Scope = DEFAULT_SCOPE
) -> StreamingQuery:
    """Maintain each player's battle and unlock counts, highest heroine level, revenue and latest app version."""
    measures = aliased_columns(
        battles=count_of("battle_finish"),
        wins=f"count_if(event_name = 'battle_finish' AND {IS_WIN})",
        scenes=count_of("scene_unlock"),
        photos=count_of("new_photo"),
        videos=count_of("new_video"),
        top_level="max(IF(event_name = 'heroine_upgrade', final_level, NULL))",
        revenue=REVENUE,
        last_seen="max(event_time)",
        last_version="max_by(app_version, struct(event_time, event_id))",
    )
    progress = scope.apply(events).groupBy("user_id").agg(*measures)
    return sink.start(
        PROGRESS_TABLE, progress, {PROGRESS_TABLE: make_upsert_writer("user_id")}
    )

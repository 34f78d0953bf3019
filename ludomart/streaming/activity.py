"""Streaming hourly and daily totals with exact distinct user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_PAYMENT, money_sum
from ludomart.functions.times import DAY, HOUR, date_of, hour_start, seconds_between
from ludomart.ingest.backlog import get_new_rows
from ludomart.marts.activity import HOURLY_TOTALS, roll_up_user_hours
from ludomart.marts.catalog import USERS
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.event_log import LOG_COLUMNS
from ludomart.sources.table import Table
from ludomart.streaming.sightings import FirstSeenTracker
from ludomart.streaming.sink import Sink, add_to_totals, make_append_writer

HOURLY_TABLE = "live_hourly_monitor"
DAILY_TABLE = "live_daily_active"
EXCLUDED_EVENTS_TABLE = "live_set_aside"
COUNTED_IDS_TABLE = "live_counted_ids"

# An event is on time if received at most a day after its event time, or an hour before it (clock skew).
MAX_DELAY_SECONDS = DAY
MAX_LEAD_SECONDS = HOUR

_USER_HOURS = FirstSeenTracker(
    ("user_id", "app_version", "time"), {"first_seen": "true", "first_paid": IS_PAYMENT}
)
_USER_DATES = FirstSeenTracker(("user_id", "date"), {"first_on_time": "on_time"})


def follow_hourly_monitor(
    events: DataFrame, sink: Sink, scope: Scope = DEFAULT_SCOPE
) -> StreamingQuery:
    """Maintain the hourly health mart by adding each micro-batch to the totals of the affected hours.

    Platforms are looked up in the warehouse's ``user_data`` table when each batch is processed.
    """

    def compute_hourly_increments(batch_df: DataFrame) -> DataFrame:
        user_hours = _USER_HOURS.summarize(
            batch_df, **(HOURLY_TOTALS | {"total_events": "count_if(arrived)"})
        )
        return roll_up_user_hours(
            user_hours,
            sink.warehouse.read(USERS),
            active="first_seen",
            paying="first_paid",
        )

    def update_hourly_totals(
        table: Table, increments_df: DataFrame, batch_id: int
    ) -> None:
        add_to_totals(
            table, increments_df, ["time", "platform", "app_version"], batch_id
        )

    stream_df = scope.apply(events).select(
        "user_id",
        "app_version",
        "event_name",
        "amount",
        *aliased_columns(time=hour_start()),
    )
    return sink.start(
        HOURLY_TABLE,
        _USER_HOURS.track(stream_df),
        {HOURLY_TABLE: update_hourly_totals},
        prepare=compute_hourly_increments,
    )


def follow_daily_active(
    events: DataFrame, sink: Sink, scope: Scope = DEFAULT_SCOPE
) -> StreamingQuery:
    """Maintain daily active users, event counts and revenue, deduplicating redelivered events.

    Events that are not on time count only towards ``set_aside`` and are stored in full in a
    separate table. A date's other metrics are therefore final one day after it ends.

    Events are deduplicated against a table of already counted IDs, from which each batch reads only
    its own ID range. ``dropDuplicates`` would keep every ID ever seen in the state store.
    """

    def deduplicate_events(df: DataFrame) -> DataFrame:
        counted_ids_table = sink.warehouse.table(COUNTED_IDS_TABLE)
        return (
            get_new_rows(df, counted_ids_table.read())
            if counted_ids_table.exists()
            else df.distinct()
        )

    def update_daily_totals(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        new_events = deduplicate_events(
            batch_df.filter("arrived").select("event_id", "date", "on_time", "paid")
        )
        new_activity = new_events.unionByName(
            _USER_DATES.summarize(batch_df), allowMissingColumns=True
        )
        increments = aliased_columns(
            dau="count_if(first_on_time)",
            events="count_if(on_time)",
            revenue=money_sum("IF(on_time, paid, NULL)"),
            set_aside="count_if(NOT on_time)",
        )
        add_to_totals(
            table, new_activity.groupBy("date").agg(*increments), ["date"], batch_id
        )

    # Write the IDs last, so a batch replayed after a restart does not treat its own events as duplicates.
    writers = {
        EXCLUDED_EVENTS_TABLE: make_append_writer(
            lambda batch_df: deduplicate_events(
                batch_df.filter("NOT on_time").select("late_row.*")
            )
        ),
        DAILY_TABLE: update_daily_totals,
        COUNTED_IDS_TABLE: make_append_writer(
            lambda batch_df: batch_df.filter("arrived").select("event_id")
        ),
    }
    is_on_time = f"{seconds_between('event_time', 'received_at')} BETWEEN -{MAX_LEAD_SECONDS} AND {MAX_DELAY_SECONDS}"
    derived_columns = aliased_columns(
        date=date_of(),
        on_time=is_on_time,
        paid=f"IF({IS_PAYMENT}, amount, NULL)",
        late_row=f"IF({is_on_time}, NULL, struct({', '.join(LOG_COLUMNS)}))",
    )
    return sink.start(
        DAILY_TABLE,
        _USER_DATES.track(
            scope.apply(events).select("event_id", "user_id", *derived_columns)
        ),
        writers,
    )

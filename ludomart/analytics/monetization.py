"""Monetization metrics: purchase funnel, payment conversion, top payers and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns, quoted
from ludomart.functions.measures import (
    IS_PAYMENT,
    REVENUE,
    is_event_in,
    money_sum,
    safe_divide,
)
from ludomart.functions.times import MINUTE, WEEK, date_of, month_start, seconds_between
from ludomart.ingest.repeats import DEDUP_COLUMNS
from ludomart.marts.users import user_data
from ludomart.operators.fence import with_optimizer_barrier
from ludomart.operators.funnel import build_ordered_funnel
from ludomart.operators.running import (
    select_event_steps,
    last_before,
    next_value,
    running_count,
    with_running,
)
from ludomart.operators.slices import measure_skew
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.payload import EVENT_COLUMNS

PURCHASE_STAGES = (
    "registered",
    "tutorial",
    "battle_finish",
    "scene_unlock",
    "payment_started",
    "payment_completed",
)
PAYMENT_TIMEOUT = 30 * MINUTE
TOP_PAYERS = 10


def first_purchase_funnel(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count users per campaign who reach each stage from registration to purchase, in order and within a week."""
    stage_structs = ", ".join(
        f"struct({stage} AS stage, {quoted(name)} AS event_name, count_if(stage = {stage}) AS users, "
        f"avg(IF(stage = {stage}, seconds, NULL)) AS mean_seconds)"
        for stage, name in enumerate(PURCHASE_STAGES, 1)
    )
    return (
        build_ordered_funnel(scope.apply(events), PURCHASE_STAGES, WEEK)
        .join(user_data(events, scope, ["utm_campaign"]), "user_id")
        .groupBy("utm_campaign")
        .agg(*aliased_columns(stages=f"array({stage_structs})"))
        .selectExpr("utm_campaign", "inline(stages)")
    )


def payment_conversion(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute payment starts, conversions, time to completion and unmatched completions per date and platform.

    A start converts if the user's next payment event is a completion within 30 minutes.
    Duplicate events count once, including when determining the user's platform.
    """
    payments = scope.apply(events).filter(
        is_event_in("payment_started", "payment_completed")
    )
    event_struct = "struct(event_time, completes)"
    adjacent_events = {
        "earlier": last_before(event_struct),
        "later": next_value(event_struct),
    }
    seconds_to_next = seconds_between("event_time", "later.event_time")
    is_converted = (
        f"NOT completes AND later.completes AND {seconds_to_next} <= {PAYMENT_TIMEOUT}"
    )
    has_matching_start = f"NOT earlier.completes AND {seconds_between('earlier.event_time', 'event_time')} <= {PAYMENT_TIMEOUT}"
    daily_user_stats = (
        with_running(
            select_event_steps(payments, completes=IS_PAYMENT),
            adjacent_events,
            distinct=True,
        )
        .select(
            "*",
            *aliased_columns(
                took=f"IF({is_converted}, {seconds_to_next}, NULL)",
                stray=f"completes AND ({has_matching_start}) IS NOT TRUE",
            ),
        )
        .groupBy("user_id", *aliased_columns(date=date_of()))
        .agg(
            *aliased_columns(
                starts="count_if(NOT completes)",
                hits="count(took)",
                strays="count_if(stray)",
                took="sum(took)",
            )
        )
    )
    platforms = user_data(
        events.select(*EVENT_COLUMNS, "platform").distinct(), scope, ["platform"]
    )
    return (
        daily_user_stats.join(platforms, "user_id")
        .groupBy("date", "platform")
        .agg(
            *aliased_columns(
                started="sum(starts)",
                converted="sum(hits)",
                unmatched_completions="sum(strays)",
                conversion=safe_divide("sum(hits)", "sum(starts)"),
                mean_seconds=safe_divide("sum(took)", "sum(hits)"),
            )
        )
    )


def top_payers(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, places: int = TOP_PAYERS
) -> DataFrame:
    """Return the top payers by revenue per month and campaign, with each payer's share of the group's revenue."""
    group_keys = ["month_start", "utm_campaign"]
    payers = with_optimizer_barrier(
        scope.apply(events)
        .filter(IS_PAYMENT)
        .groupBy("user_id", *aliased_columns(month_start=month_start()))
        .agg(*aliased_columns(payments="count(*)", revenue=REVENUE))
        .filter("revenue > 0")
        .join(
            user_data(events, scope, ["utm_campaign"]).drop("install_time"), "user_id"
        )
    )
    # With rank as the only window function, Spark keeps just the top N rows per partition before the shuffle.
    rank = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY revenue DESC, user_id)"
    top_ranked = payers.select("*", *aliased_columns(rank=rank)).filter(
        f"rank <= {places}"
    )
    totals = payers.groupBy(*group_keys).agg(*aliased_columns(total="sum(revenue)"))
    return top_ranked.join(totals, group_keys).select(
        *group_keys,
        "rank",
        "user_id",
        "payments",
        "revenue",
        *aliased_columns(share=safe_divide("revenue", "total")),
    )


def repeat_purchases(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute payers, revenue, repeat rate and time to next purchase per purchase number.

    A purchase is a completed payment with a positive amount. Duplicate and resent events count once.
    """
    payments = scope.apply(events).filter(IS_PAYMENT)
    window_columns = {
        "purchase_number": running_count(),
        "next_time": next_value("event_time"),
    }
    positive_payments = with_optimizer_barrier(
        payments.select("event_id", *DEDUP_COLUMNS, "amount")
    ).filter("amount > 0")
    deduplicated = positive_payments.groupBy(*DEDUP_COLUMNS, "amount").agg(
        *aliased_columns(event_id="min(event_id)")
    )
    purchases = with_running(
        select_event_steps(deduplicated, "amount"),
        window_columns,
        load=measure_skew(payments),
    )
    measures = aliased_columns(
        payers="count(*)",
        revenue=money_sum("amount"),
        repeaters="count(next_time)",
        repeat_rate=safe_divide("count(next_time)", "count(*)"),
        mean_seconds_to_next=f"avg({seconds_between('event_time', 'next_time')})",
    )
    return purchases.groupBy("purchase_number").agg(*measures)

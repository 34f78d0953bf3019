"""Revenue attribution for acquisition and re-engagement campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_PAYMENT, is_event_in, money_sum
from ludomart.functions.times import epoch_seconds, month_start
from ludomart.operators.fence import with_optimizer_barrier
from ludomart.operators.running import (
    select_event_steps,
    last_before,
    max_before,
    running_count,
    running_sum,
    with_running,
)
from ludomart.operators.slices import SkewStats, time_slice_expr, measure_skew
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

_GROUP_KEYS = ("month_start", "utm_campaign")
_DESCENDING_SORT_KEYS = {"seconds_back": f"-{epoch_seconds()}", "id_back": "~event_id"}


def campaign_attribution(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute attributed payments and first-touch, last-touch and linear revenue per payment month and campaign.

    A touch is a registration with a campaign. First-touch credits the full payment to the user's first
    touch, last-touch to the latest preceding touch, and linear splits it equally across all preceding
    touches. Payments with no preceding touch are attributed to ``other``. Duplicate events count once.
    """
    candidates = select_event_steps(
        scope.apply(events).filter(is_event_in("registered", "payment_completed")),
        touch="nullif(IF(event_name = 'registered', utm_campaign, NULL), '')",
        paid=f"IF({IS_PAYMENT}, coalesce(amount, 0), NULL)",
        month_start=month_start(),
        **_DESCENDING_SORT_KEYS,
    )
    touch_history = {
        "touches": running_count("touch IS NOT NULL"),
        "earliest": max_before(
            "IF(touch IS NULL, NULL, struct(seconds_back, id_back, touch))"
        ),
        "latest": last_before("touch"),
    }
    skew_stats = measure_skew(candidates)
    steps = with_optimizer_barrier(candidates).filter(
        "touch IS NOT NULL OR paid IS NOT NULL"
    )
    steps = materialize(
        with_running(steps, touch_history, distinct=True, load=skew_stats), "touches"
    )

    payments = steps.filter("paid IS NOT NULL")
    attributions = _compute_linear_attribution(steps, skew_stats)
    for df, attribution_columns in [
        (
            payments,
            aliased_columns(
                utm_campaign="coalesce(earliest.touch, 'other')", first="paid"
            ),
        ),
        (
            payments,
            aliased_columns(utm_campaign="coalesce(latest, 'other')", last="paid"),
        ),
        (
            payments.filter("touches = 0"),
            aliased_columns(
                utm_campaign="'other'", payments="1L", shared="double(paid)"
            ),
        ),
    ]:
        attributions = attributions.unionByName(
            df.select("month_start", *attribution_columns), allowMissingColumns=True
        )
    totals = aliased_columns(
        payments="sum(payments)",
        first_touch_revenue=money_sum("first"),
        last_touch_revenue=money_sum("last"),
        shared_revenue="sum(shared)",
    )
    return attributions.groupBy(*_GROUP_KEYS).agg(*totals).filter("payments > 0")


def _compute_linear_attribution(steps: DataFrame, skew_stats: SkewStats) -> DataFrame:
    """Compute attributed ``payments`` and linear (``shared``) revenue per user, campaign and month.

    Each touch is credited one share of every later payment. To avoid joining touches to individual
    payments, this uses a reverse running sum within the touch's month and the user's monthly totals
    for later months.
    """
    shares = steps.select(
        "*", *aliased_columns(share="coalesce(try_divide(double(paid), touches), 0D)")
    )
    reverse_totals = with_running(
        shares.drop("earliest", "latest"),
        {"payments": running_count("paid IS NOT NULL"), "shares": running_sum("share")},
        keys=["user_id", "month_start"],
        order=list(_DESCENDING_SORT_KEYS),
        slice_by=f"-{time_slice_expr(steps)}",
        load=skew_stats,
    )
    grouped_touches = reverse_totals.filter("touch IS NOT NULL").groupBy(
        "user_id", "month_start", *aliased_columns(utm_campaign="touch")
    )
    same_month = grouped_touches.agg(
        *aliased_columns(
            times="count(*)", payments="max(payments)", shared="sum(shares)"
        )
    )
    monthly_payments = shares.filter("paid IS NOT NULL").groupBy(
        "user_id", *aliased_columns(later_month="month_start")
    )
    later_months = same_month.join(
        monthly_payments.agg(*aliased_columns(count="count(*)", total="sum(share)")),
        "user_id",
    )
    later_months = later_months.filter("later_month > month_start")
    attributions = same_month.select(
        "user_id", *_GROUP_KEYS, "payments", "shared"
    ).union(
        later_months.selectExpr(
            "user_id", "later_month", "utm_campaign", "count", "times * total"
        )
    )
    return (
        attributions.groupBy("user_id", *_GROUP_KEYS)
        .agg(*aliased_columns(payments="max(payments)", shared="sum(shared)"))
        .drop("user_id")
    )

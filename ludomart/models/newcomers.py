"""Predict new players' first-month churn and revenue from their first three days of activity."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import REVENUE, count_of, money_sum
from ludomart.functions.times import HOUR, timestamp_literal, seconds_between
from ludomart.models.regression import RidgeRegression
from ludomart.operators.skew import join_spread
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

FEATURE_WINDOW_HOURS = 72
CHURN_FROM_DAY = 7
MONTH_DAYS = 30

_FEATURE_EVENTS = (
    "login",
    "tutorial",
    "battle_finish",
    "heroine_upgrade",
    "shop_open",
    "payment_started",
    "payment_completed",
)
_FEATURE_AGGREGATES = {
    **{name: f"sum({name})" for name in _FEATURE_EVENTS},
    "spent": "sum(revenue)",
    "active_hours": "count(*)",
    "second_day": "count_if(age_hours DIV 24 = 1)",
    "third_day": "count_if(age_hours DIV 24 = 2)",
}
_FEATURES = {name: f"log1p(greatest({name}, 0))" for name in _FEATURE_AGGREGATES} | {
    "tried_to_pay": "payment_started + payment_completed > 0",
    "came_back": "second_day + third_day > 0",
}


@dataclass(frozen=True)
class CohortSplit:
    """Install time bounds for the training cohort and the later scoring cohort; ``*_until`` bounds are exclusive."""

    learned_until: datetime = datetime(2026, 8, 1)
    first_scored: datetime = datetime(2026, 9, 1)
    scored_until: datetime = datetime(2026, 12, 1)

    def split(self, players: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``players`` into training and scoring sets by install time."""
        materialized_df = materialize(players, "first-months")
        in_scoring_cohort = f"install_time >= {timestamp_literal(self.first_scored)} AND install_time < {timestamp_literal(self.scored_until)}"
        return materialized_df.filter(
            f"install_time < {timestamp_literal(self.learned_until)}"
        ), materialized_df.filter(in_scoring_cohort)


DEFAULT_COHORT_SPLIT = CohortSplit()


def predict_churn(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    cohorts: CohortSplit = DEFAULT_COHORT_SPLIT,
) -> DataFrame:
    """Return each player's ``probability`` of churn (no events from day 7 to day 30) and the actual ``churned`` label."""
    training_df, scoring_df = cohorts.split(first_months(events, scope))
    predictions = RidgeRegression("churned", _FEATURES).fit(training_df)(scoring_df)
    return predictions.selectExpr("user_id", "churned", "prediction AS probability")


def predict_revenue(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    cohorts: CohortSplit = DEFAULT_COHORT_SPLIT,
) -> DataFrame:
    """Return each player's predicted and actual ``revenue`` from day 3 to day 30.

    Uses a hurdle model: the probability of paying times the expected amount given payment. Amounts are uncapped
    and modelled as log-normal, so an outlier such as a shared account spending 1000x more counts without dominating the fit.
    """
    training_df, scoring_df = cohorts.split(first_months(events, scope))
    payers = training_df.filter("revenue > 0")
    propensity_model = RidgeRegression("revenue > 0", _FEATURES).fit(training_df)
    log_revenue_model = RidgeRegression(
        "ln(revenue)", _FEATURES, family="gaussian"
    ).fit(payers)
    (residual_variance,) = (
        log_revenue_model(payers)
        .selectExpr("coalesce(avg(pow(ln(revenue) - prediction, 2)), 0D)")
        .first()
    )
    predictions = log_revenue_model(
        propensity_model(scoring_df).withColumnRenamed("prediction", "chance")
    )
    expected_revenue = f"chance * exp(prediction + {residual_variance!r}D / 2)"
    return predictions.select(
        "user_id", "revenue", *aliased_columns(predicted_revenue=expected_revenue)
    )


def first_months(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build per-user features for the 72 hours from the exact install time, plus ``churned`` and ``revenue`` labels."""
    scoped_events = scope.apply(events)
    installs = scoped_events.groupBy("user_id").agg(
        *aliased_columns(install_time="min(event_time)", count="count(*)")
    )
    installs = materialize(installs, "installs")
    hourly_activity = (
        join_spread(scoped_events, installs, "user_id", "event_id", counts=installs)
        .select(
            "*",
            *aliased_columns(
                age_hours=f"{seconds_between('install_time', 'event_time')} DIV {HOUR}"
            ),
        )
        .filter(f"age_hours < {MONTH_DAYS * 24}")
        .groupBy("user_id", "install_time", "age_hours")
        .agg(
            *aliased_columns(
                revenue=REVENUE, **{name: count_of(name) for name in _FEATURE_EVENTS}
            )
        )
    )
    features = {
        name: f"{agg_expr} FILTER (WHERE age_hours < {FEATURE_WINDOW_HOURS})"
        for name, agg_expr in _FEATURE_AGGREGATES.items()
    }
    labels = aliased_columns(
        churned=f"max(age_hours) < {CHURN_FROM_DAY * 24}",
        revenue=money_sum(f"IF(age_hours >= {FEATURE_WINDOW_HOURS}, revenue, NULL)"),
    )
    return hourly_activity.groupBy("user_id", "install_time").agg(
        *aliased_columns(**features), *labels
    )

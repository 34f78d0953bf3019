"""Analysis of the no-jokers A/B test, using the arm assignments in the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns, quoted
from ludomart.functions.measures import REVENUE, count_of
from ludomart.functions.times import date_of
from ludomart.marts.users import DIMENSIONS, user_data
from ludomart.scope import DEFAULT_SCOPE, Scope

CONTROL_ARM = "off"
TREATMENT_ARM = "on"

_METRICS = {
    "revenue": REVENUE,
    "battles": count_of("battle_finish"),
    "returned": f"IF({date_of('min(event_time)')} < {date_of('max(event_time)')}, 1, 0)",
}


def user_outcomes(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return each user's ``arm``, ``revenue``, ``battles`` and whether they ``returned`` on a later date."""
    assignments = user_data(events, scope, ["ab_jockers"]).selectExpr(
        "user_id", "ab_jockers AS arm"
    )
    return (
        scope.apply(events)
        .groupBy("user_id")
        .agg(*aliased_columns(**_METRICS))
        .join(assignments, "user_id")
    )


def ab_test_summary(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute the mean and variance of each metric per arm, with Welch's t-statistic against the control arm."""
    metric_pairs = ", ".join(
        f"{quoted(name)}, CAST({name} AS DOUBLE)" for name in _METRICS
    )
    is_control = f"arm = {quoted(CONTROL_ARM)}"

    def control_value_expr(expr: str) -> str:
        return f"max(IF({is_control}, {expr}, NULL)) OVER (PARTITION BY metric)"

    welch_t = f"try_divide(mean - {control_value_expr('mean')}, sqrt(variance / users + {control_value_expr('variance / users')}))"
    return (
        user_outcomes(events, scope)
        .selectExpr("arm", f"stack({len(_METRICS)}, {metric_pairs}) AS (metric, value)")
        .groupBy("arm", "metric")
        .agg(
            *aliased_columns(
                users="count(*)", mean="avg(value)", variance="var_samp(value)"
            )
        )
        .select("*", *aliased_columns(t_statistic=f"IF({is_control}, NULL, {welch_t})"))
    )


def assignment_balance(users: DataFrame) -> DataFrame:
    """Check for sample ratio mismatch across ``all`` users and within each value of each dashboard dimension.

    An absolute ``z_score`` above about 3 is unlikely under random 50/50 assignment and indicates that
    the arms differ by more than the treatment.
    """
    dimension_pairs = ", ".join(f"{quoted(name)}, {name}" for name in DIMENSIONS)
    return (
        users.filter(f"ab_jockers IN ({quoted(TREATMENT_ARM)}, {quoted(CONTROL_ARM)})")
        .select("*", *aliased_columns(treated=f"ab_jockers = {quoted(TREATMENT_ARM)}"))
        .selectExpr(
            "treated",
            f"stack({len(DIMENSIONS) + 1}, {dimension_pairs}, 'all', NULL) AS (attribute, value)",
        )
        .groupBy("attribute", "value")
        .agg(
            *aliased_columns(
                treated_users="count_if(treated)", control_users="count_if(NOT treated)"
            )
        )
        .selectExpr(
            "*",
            "(treated_users - control_users) / sqrt(treated_users + control_users) AS z_score",
        )
    )

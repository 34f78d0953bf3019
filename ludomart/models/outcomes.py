"""Predict a battle's win probability from information available at its start."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ludomart.analytics.heroines import finished_battles
from ludomart.functions import aliased_columns
from ludomart.functions.measures import is_event_in
from ludomart.functions.times import timestamp_literal
from ludomart.models.regression import RidgeRegression
from ludomart.operators.running import last_before, running_count, with_running
from ludomart.operators.skew import join_spread
from ludomart.operators.slices import measure_skew
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

TRAINING_CUTOFF = datetime(2026, 10, 1)

# Predictions are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 0.001

# Difficulty increases in stages, so the experience effect is piecewise, with knots at these battle counts.
_STAGES = (0, 4, 16, 64, 256)

# Each heroine's win rate is smoothed with this many pseudo-observations at the overall win rate.
PRIOR_BATTLES = 30

_WIN_LOG_ODDS = "ln((earlier_wins + 2) / (earlier - earlier_wins + 2))"
_MODEL = RidgeRegression(
    "won",
    {
        "form": _WIN_LOG_ODDS,
        "proven_form": f"{_WIN_LOG_ODDS} * earlier / (earlier + 20)",
        "last_outcome": "coalesce(last_outcome, 0)",
        "team_size": "size(team)",
        "team_edge": "coalesce(team_edge, 0)",
        **{
            f"experience_{stop}": f"log1p(least(greatest(earlier, {start}), {stop})) - log1p({start})"
            for start, stop in zip(_STAGES, _STAGES[1:])
        },
    },
)


def predict_battles(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on battles finished before ``cutoff`` and predict the win ``probability`` of those started at or after it.

    Features are derived from the team composition and the same player's previous battle results.
    """
    history_aggregates = {
        "fought": running_count(),
        "wins": running_count("won"),
        "last_outcome": last_before("IF(won, 1, -1)"),
    }
    skew_stats = measure_skew(
        scope.apply(events).filter(is_event_in("battle_start", "battle_finish"))
    )
    battles = materialize(
        with_running(
            finished_battles(events, scope, skew_stats).drop("app_version"),
            history_aggregates,
            load=skew_stats,
        )
        .select(
            "*",
            *aliased_columns(earlier="fought - 1", earlier_wins="wins - IF(won, 1, 0)"),
        )
        .drop("fought", "wins"),
        "battle-histories",
    )
    battles = battles.select(
        "*", *aliased_columns(learned=f"finish_time < {timestamp_literal(cutoff)}")
    )
    battles = materialize(
        battles.join(_compute_team_advantages(battles), "event_id", "left"),
        "battle-features",
    )
    predictions = _MODEL.fit(battles.filter("learned"))(
        battles.filter(f"event_time >= {timestamp_literal(cutoff)}")
    )
    clipped_probability = (
        f"least(greatest(prediction, {MIN_PROBABILITY}), {1 - MIN_PROBABILITY})"
    )
    return predictions.select(
        "event_id", "user_id", "won", *aliased_columns(probability=clipped_probability)
    )


def _compute_team_advantages(battles: DataFrame) -> DataFrame:
    """Sum each team's heroine win rates relative to the baseline, using leave-one-out target encoding.

    Win rates come from the training (``learned``) battles. Every heroine is included, however rare,
    with her win rate shrunk towards the baseline.
    """
    (baseline_win_rate,) = (
        battles.filter("learned").selectExpr("coalesce(avg(int(won)), 0.5D)").first()
    )
    residual = f"IF(learned, int(won) - {baseline_win_rate!r}D, 0)"
    picks = battles.select(
        "event_id",
        *aliased_columns(
            heroine="explode(team)", own_luck=residual, own="int(learned)"
        ),
    )
    heroine_stats = picks.groupBy("heroine").agg(
        *aliased_columns(count="count(*)", luck="sum(own_luck)", fought="sum(own)")
    )
    # Multiplying a win rate difference by 4 approximates a log-odds difference, the scale the ridge model expects.
    team_advantage = f"4 * sum((luck - own_luck) / (fought - own + {PRIOR_BATTLES}))"
    picks_with_stats = join_spread(
        picks, heroine_stats, "heroine", "event_id", counts=heroine_stats
    )
    return picks_with_stats.groupBy("event_id").agg(
        *aliased_columns(team_edge=team_advantage)
    )

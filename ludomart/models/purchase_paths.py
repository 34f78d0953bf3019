"""Compute the probability of reaching a first purchase from each game state.

Player progress is modelled as an absorbing Markov chain. A state is an event name and the number of
scenes unlocked so far, and transition probabilities are estimated from the event log. Iterating over
the full chain would take one pass per step of the longest path. Since players can only advance to the
next scene, each scene is instead solved independently from its observed transitions, and the results
are then propagated across scenes.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_PAYMENT
from ludomart.operators.running import (
    select_event_steps,
    next_value,
    running_count,
    with_running,
)
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

# A state is eliminated only if that creates at most this many transitions, which keeps the chain sparse.
MAX_ELIMINATIONS = 400
CONVERGENCE_TOLERANCE = 1e-14

# Absorbing states of a scene: purchase, advance to the next scene, or drop off.
_PAYS, _ADVANCES, _LEAVES = -3, -2, -1

# ``within`` is the probability of purchasing in the state's scene; ``onward`` is that of advancing to the next.
_SOLUTION_SCHEMA = "event_name STRING, scene_number BIGINT, visits BIGINT, within DOUBLE, onward DOUBLE"


def compute_purchase_probabilities(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    max_bypasses: int = MAX_ELIMINATIONS,
) -> DataFrame:
    """Return the ``visits`` and purchase ``probability`` of each state observed up to a first purchase."""
    transitions_by_scene = _count_transitions(events, scope).groupBy("scene_number")
    states = materialize(
        transitions_by_scene.applyInPandas(
            lambda pdf: _solve_scene(pdf, max_bypasses), _SOLUTION_SCHEMA
        ),
        "scenes",
    )
    entry_states = _propagate_across_scenes(
        states.where("event_name = 'scene_unlock'").select(
            "scene_number", "within", "onward"
        )
    )
    next_scene_probs = entry_states.selectExpr(
        "scene_number - 1 AS scene_number", "within AS beyond"
    )
    probability = aliased_columns(
        probability="least(within + onward * coalesce(beyond, 0), 1)"
    )
    return states.join(next_scene_probs, "scene_number", "left").select(
        "event_name", "scene_number", "visits", *probability
    )


def _count_transitions(events: DataFrame, scope: Scope) -> DataFrame:
    """Count transitions from each state by ``next_event`` and absorbing state (``way_out``, or 0 if none)."""
    steps = select_event_steps(
        scope.apply(events).where("event_name IS NOT NULL"), "event_name"
    )
    running_columns = {
        "scene_number": running_count("event_name = 'scene_unlock'"),
        "payments": running_count(IS_PAYMENT),
        "next_event": next_value("event_name"),
    }
    absorbing_state = f"""CASE
        WHEN {IS_PAYMENT} THEN {_PAYS}
        WHEN next_event = 'scene_unlock' THEN {_ADVANCES}
        WHEN next_event IS NULL THEN {_LEAVES}
        ELSE 0
    END"""
    return (
        with_running(steps, running_columns, distinct=True)
        .where(f"payments = IF({IS_PAYMENT}, 1, 0)")
        .groupBy(
            "scene_number",
            "event_name",
            "next_event",
            *aliased_columns(way_out=absorbing_state),
        )
        .agg(*aliased_columns(moves="count(*)"))
    )


def _solve_scene(transitions: pd.DataFrame, max_bypasses: int) -> pd.DataFrame:
    """Solve one scene for its states' purchase and advance probabilities. Avoids subtraction so zeros stay exact."""
    sources, event_names = pd.factorize(transitions["event_name"])
    targets = np.where(
        transitions["way_out"] < 0,
        transitions["way_out"],
        event_names.get_indexer(transitions["next_event"]),
    )
    out_edges = defaultdict(Counter)
    for source, target, count in zip(
        sources.tolist(), targets.tolist(), transitions["moves"].tolist()
    ):
        if source != target:
            out_edges[source][target] += count

    absorption_probs = np.zeros((len(event_names) + 3, 3))
    absorption_probs[[_PAYS, _ADVANCES], [0, 1]] = 1
    eliminated = _eliminate_states(out_edges, max_bypasses)
    _iterate_until_converged(out_edges, absorption_probs)
    for state, transition_probs in reversed(eliminated.items()):
        absorption_probs[state] = (
            np.array(list(transition_probs.values()))
            @ absorption_probs[list(transition_probs)]
        )
    state_visits = {
        "event_name": event_names,
        "visits": transitions.groupby(sources)["moves"].sum().to_numpy(),
    }
    purchase_probs, advance_probs, _ = absorption_probs[: len(event_names)].T
    return pd.DataFrame(state_visits).assign(
        scene_number=transitions["scene_number"].iloc[0],
        within=purchase_probs,
        onward=advance_probs,
    )


def _eliminate_states(
    out_edges: dict[int, Counter], max_bypasses: int
) -> dict[int, dict[int, float]]:
    """Eliminate low-degree states in place to collapse long paths and cycles; return their transition probabilities."""
    in_edges, eliminated = defaultdict(set), {}
    for source, targets in out_edges.items():
        for target in targets:
            in_edges[target].add(source)
    for state in sorted(
        out_edges, key=lambda state: len(in_edges[state]) * len(out_edges[state])
    ):
        if len(in_edges[state]) * len(out_edges[state]) > max_bypasses:
            continue
        total = out_edges[state].total()
        eliminated[state] = {
            target: count / total for target, count in out_edges.pop(state).items()
        }
        incoming_counts = {
            source: out_edges[source].pop(state) for source in in_edges.pop(state)
        }
        for target, probability in eliminated[state].items():
            in_edges[target].discard(state)
            for source in incoming_counts.keys() - {target}:
                out_edges[source][target] += incoming_counts[source] * probability
                in_edges[target].add(source)
    return eliminated


def _iterate_until_converged(
    out_edges: dict[int, Counter], absorption_probs: np.ndarray
) -> None:
    """Solve the remaining high-degree states in place by fixed-point iteration; the last column is the unabsorbed mass."""
    states = list(out_edges)
    out_degrees = [len(targets) for targets in out_edges.values()]
    targets = [target for edges in out_edges.values() for target in edges]
    counts = np.array(
        [count for edges in out_edges.values() for count in edges.values()], float
    )
    transition_probs = counts / np.repeat(
        [edges.total() for edges in out_edges.values()], out_degrees
    )
    absorption_probs[states, -1] = 1
    while absorption_probs[:, -1].max() > CONVERGENCE_TOLERANCE:
        absorption_probs[states] = np.add.reduceat(
            transition_probs[:, None] * absorption_probs[targets],
            np.cumsum(out_degrees) - out_degrees,
        )


def _propagate_across_scenes(entry_states: DataFrame) -> DataFrame:
    """Extend ``within`` to include purchases in all later scenes, doubling the number of scenes covered per iteration."""
    num_scenes = entry_states.count()
    stride = 1
    while stride < num_scenes:
        shifted_states = entry_states.select(
            *aliased_columns(
                scene_number=f"scene_number - {stride}",
                later="within",
                further="onward",
            )
        )
        combined_probs = aliased_columns(
            within="within + onward * coalesce(later, 0)",
            onward="onward * coalesce(further, 0)",
        )
        entry_states = materialize(
            entry_states.join(shifted_states, "scene_number", "left").select(
                "scene_number", *combined_probs
            ),
            "linked",
        )
        stride *= 2
    return entry_states

"""Jointly estimate heroine strength and player skill with L2-regularised logistic regression.

A battle's log-odds of a win are the player's rating plus the ratings of the team's heroines. The
ratings minimise the log loss plus half their sum of squares.

Player ratings are coupled only through the heroines, so each player's lineups are materialized once,
in a single row. Each iteration scans these rows, optimises each player's rating given the current
heroine ratings, and aggregates the gradient and Hessian for one Newton step on the heroine ratings.
This converges in a few iterations regardless of the player count, and no iteration shuffles or writes lineups.

The Hessian grows quadratically with the number of heroines. When there are too many, player and heroine
ratings are instead stored as rows of one table that is joined to the lineups on each iteration. Each row
holds its recent step history, from which L-BFGS computes the next step (in the compact form of Byrd,
Nocedal and Schnabel, 1994). The step's coefficients come from a few aggregates over the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ludomart.analytics.heroines import finished_battles
from ludomart.functions import aliased_columns
from ludomart.functions.measures import sums
from ludomart.operators.skew import make_salted_join
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

TOLERANCE = 1e-7
MAX_PASSES = 500
LBFGS_HISTORY_SIZE = 5
# Limits on the number of ratings solved in one Newton step and the number of lineups in a player's row.
MAX_SHARED_RATINGS = 512
MAX_LINEUPS_IN_ROW = 50_000

_ROUNDING_TOLERANCE = 1e-12
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_CELLS_PER_BATCH = 1 << 20
_HISTORY_INDICES = range(LBFGS_HISTORY_SIZE)


def fit_strength_ratings(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the ``battles`` count and ``odds`` (``exp(rating)``) of every user and heroine in a finished battle.

    The fit converges when no rating would change by more than ``tolerance``.
    """
    teams = finished_battles(events, scope).groupBy(
        "user_id", *aliased_columns(team="sort_array(team)")
    )
    lineups = materialize(
        teams.agg(*aliased_columns(battles="count(*)", wins="count_if(won)")),
        "line-ups",
    )
    # A player with too many lineups for one row gets a shared rating, aggregated across rows like a heroine's.
    skewed_users = lineups.groupBy("user_id").agg(
        *aliased_columns(battles="sum(battles)", count="count(*)")
    )
    skewed_users = skewed_users.filter(f"count > {MAX_LINEUPS_IN_ROW}").select(
        "user_id", *aliased_columns(heroine="string(NULL)"), "battles"
    )
    picks = lineups.select(
        *aliased_columns(user_id="bigint(NULL)", heroine="explode(team)"), "battles"
    )
    heroines = picks.groupBy("user_id", "heroine").agg(
        *aliased_columns(battles="sum(battles)")
    )
    shared = (
        heroines.union(skewed_users)
        .orderBy("user_id", "heroine")
        .take(MAX_SHARED_RATINGS + 1)
    )
    if len(shared) > MAX_SHARED_RATINGS:
        return _fit_ratings_distributed(lineups, tolerance)

    players = materialize(_group_lineups_by_player(lineups, shared), "players")
    shared_ratings = _fit_shared_ratings(players, len(shared), tolerance)

    def fit_player_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = _PlayerBatchFit(batch, shared_ratings)
            battles = fit.by_player(fit.battles).astype(np.int64)
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"],
                    "battles": battles,
                    "odds": np.exp(fit.own),
                }
            )

    player_odds = players.filter("user_id IS NOT NULL").mapInArrow(
        fit_player_ratings, "user_id bigint, battles bigint, odds double"
    )
    shared_odds = events.sparkSession.createDataFrame(
        [(*row, odds) for row, odds in zip(shared, np.exp(shared_ratings).tolist())],
        "user_id bigint, heroine string, battles bigint, odds double",
    )
    return shared_odds.unionByName(player_odds, allowMissingColumns=True)


def _group_lineups_by_player(lineups: DataFrame, shared: list[Row]) -> DataFrame:
    """Group ``lineups`` into one row per ``user_id``, with ``takers`` holding each lineup's indices into ``shared``.

    Users who are themselves in ``shared`` instead get one row per lineup, with a null ``user_id``.
    """
    heroine_names = F.array(*(F.lit(row.heroine) for row in shared)).cast(
        "array<string>"
    )
    user_ids = F.array(*(F.lit(row.user_id) for row in shared)).cast("array<bigint>")
    team_indices = F.transform(
        "team", lambda heroine: F.array_position(heroine_names, heroine) - 1
    )
    indexed_lineups = lineups.withColumns(
        {
            "team": team_indices,
            "place": F.array_position(user_ids, F.col("user_id")) - 1,
        }
    )
    lineup_struct = "struct(IF(place < 0, team, array_append(team, place)) AS takers, battles, wins)"
    lineups_by_user = (
        indexed_lineups.filter("place < 0").repartition("user_id").groupBy("user_id")
    )
    skewed_lineups = indexed_lineups.filter("place >= 0").select(
        *aliased_columns(user_id="bigint(NULL)", lineups=f"array({lineup_struct})")
    )
    return lineups_by_user.agg(
        *aliased_columns(lineups=f"collect_list({lineup_struct})")
    ).union(skewed_lineups)


def _fit_shared_ratings(players: DataFrame, count: int, tolerance: float) -> np.ndarray:
    """Fit the ``count`` shared ratings with Newton's method, halving any step that increases the loss."""

    def compute_loss_and_step(ratings: np.ndarray) -> tuple[float, np.ndarray]:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = sum(
                (_PlayerBatchFit(batch, ratings).sums() for batch in batches),
                np.zeros(1),
            )
            indices = np.flatnonzero(totals)
            yield pa.record_batch({"cell": indices, "total": totals[indices]})

        partial_sums = players.mapInArrow(
            aggregate_partition, "cell bigint, total double"
        )
        indices, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
        totals = np.bincount(
            indices.to_numpy(), totals.to_numpy(), 1 + count + count * count
        )
        (loss,), gradient, hessian = np.split(totals, [1, 1 + count])
        step = -np.linalg.solve(
            hessian.reshape(count, count) + np.eye(count), gradient + ratings
        )
        return loss + ratings @ ratings / 2, step

    ratings = np.zeros(count)
    loss, step = compute_loss_and_step(ratings)
    for _ in range(MAX_PASSES):
        if np.abs(step).max(initial=0) <= tolerance:
            return ratings + step
        trial_loss, next_step = compute_loss_and_step(ratings + step)
        if trial_loss <= loss * (1 + _ROUNDING_TOLERANCE):
            ratings, loss, step = ratings + step, trial_loss, next_step
        else:
            step = step / 2
    raise ArithmeticError(f"the ratings did not settle in {MAX_PASSES} passes")


class _PlayerBatchFit:
    """Optimal per-player ratings (``own``) for one batch, with the shared ratings held fixed."""

    def __init__(self, players: pa.RecordBatch, shared: np.ndarray) -> None:
        member_indices, battles, wins = players["lineups"].flatten().flatten()
        self.taker = member_indices.flatten().to_numpy()
        self.battles = battles.to_numpy()
        self.wins = wins.to_numpy()
        self.player = _get_parent_indices(players["lineups"])
        self.lineup = _get_parent_indices(member_indices)
        self.has_own = players["user_id"].is_valid().to_numpy(zero_copy_only=False)
        self.own = np.zeros(len(players))
        self.count = len(shared)
        team_ratings = np.bincount(self.lineup, shared[self.taker], len(member_indices))
        for _ in range(MAX_PASSES):
            self.z = self.own[self.player] + team_ratings
            win_prob = (1 + np.tanh(self.z / 2)) / 2
            self.surprise, self.variance = (
                self.battles * win_prob - self.wins,
                self.battles * win_prob * (1 - win_prob),
            )
            step = (
                -(self.by_player(self.surprise) + self.own)
                / (self.by_player(self.variance) + 1)
                * self.has_own
            )
            if np.abs(step).max(initial=0) <= _CONVERGENCE_TOLERANCE:
                return
            # The curvature grows by at most a factor of exp(|step|), so a log-damped Newton step never overshoots.
            self.own += np.sign(step) * np.log1p(np.abs(step))
        raise ArithmeticError(
            f"the players' ratings did not settle in {MAX_PASSES} steps"
        )

    def by_player(self, values: np.ndarray) -> np.ndarray:
        """Sum per-lineup ``values`` by player."""
        return np.bincount(self.player, values, len(self.own))

    def sums(self) -> np.ndarray:
        """Return the loss, gradient and Hessian for the shared ratings as a flat array, with player ratings profiled out."""
        loss = (self.battles * np.logaddexp(0, self.z) - self.wins * self.z).sum() + (
            self.own**2
        ).sum() / 2
        gradient = np.bincount(self.taker, self.surprise[self.lineup], self.count)
        variance = self.variance[self.lineup]
        player_indices = self.player[self.lineup]
        inv_sqrt_curvature = self.has_own / np.sqrt(self.by_player(self.variance) + 1)
        hessian = self._products(self.lineup, np.sqrt(variance)) - self._products(
            player_indices, variance * inv_sqrt_curvature[player_indices]
        )
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def _products(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Compute the Gram matrix of the sparse matrix with ``values`` at ``(rows, self.taker)``; ``rows`` must be sorted."""
        gram = np.zeros((self.count, self.count))
        rows_per_block = _MAX_CELLS_PER_BATCH // max(self.count, 1)
        for start in range(0, rows.max(initial=-1) + 1, rows_per_block):
            block_slice = slice(*np.searchsorted(rows, [start, start + rows_per_block]))
            num_rows = min(rows_per_block, rows[-1] + 1 - start)
            flat_indices = (rows[block_slice] - start) * self.count + self.taker[
                block_slice
            ]
            block = np.bincount(
                flat_indices, values[block_slice], num_rows * self.count
            ).reshape(num_rows, self.count)
            gram += block.T @ block
        return gram


def _get_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())


def _fit_ratings_distributed(lineups: DataFrame, tolerance: float) -> DataFrame:
    """Fit ratings for any number of heroines with distributed L-BFGS, without collecting them to the driver."""
    heroine_keys = (
        "transform(team, heroine -> struct(bigint(NULL) AS user_id, heroine))"
    )
    member_keys = (
        f"array_prepend({heroine_keys}, struct(user_id, string(NULL) AS heroine))"
    )
    members = lineups.select(
        *aliased_columns(
            lineup="struct(user_id, team)", rated=f"explode({member_keys})"
        ),
        "battles",
        "wins",
    )
    members = materialize(members, "members")
    entity_counts = materialize(
        members.groupBy("rated").agg(
            *aliased_columns(count="count(*)", battles="sum(battles)")
        ),
        "rated",
    )
    salted_join = make_salted_join("rated", "lineup", entity_counts)

    def evaluate_step(ratings_df: DataFrame, step: Column) -> tuple[DataFrame, dict]:
        trial_df = ratings_df.withColumn("step", step).withColumn(
            "rating", F.expr("rating + step")
        )
        return _evaluate_loss(
            trial_df, salted_join(members, trial_df.select("rated", "rating"))
        )

    initial_state = aliased_columns(
        rating="0D",
        slope="0D",
        **dict.fromkeys(
            ("steps", "changes"), f"array_repeat(0D, {len(_HISTORY_INDICES)})"
        ),
    )
    ratings_df, totals = evaluate_step(
        entity_counts.select("rated", "battles", *initial_state), F.lit(0.0)
    )
    step_size = 0.25
    for _ in range(MAX_PASSES):
        if totals["largest_step"] <= tolerance:
            return ratings_df.select(
                "rated.*", "battles", *aliased_columns(odds="exp(rating)")
            )
        trial_df, trial_totals = evaluate_step(
            ratings_df, _compute_lbfgs_step(totals, step_size)
        )
        if trial_totals["loss"] <= totals["loss"] * (1 + _ROUNDING_TOLERANCE):
            ratings_df, totals, step_size = trial_df, trial_totals, 1.0
        else:
            step_size /= 2
    raise ArithmeticError(f"the ratings did not settle in {MAX_PASSES} passes")


def _evaluate_loss(trial_df: DataFrame, members: DataFrame) -> tuple[DataFrame, dict]:
    """Compute the loss, gradient and Hessian diagonal at the trial ratings; return the materialized table and its aggregates."""
    lineups = members.groupBy("lineup", "battles", "wins").agg(
        *aliased_columns(z="sum(rating)", takers="collect_list(rated)")
    )
    win_prob = "(1 + tanh(z / 2)) / 2"
    contributions = aliased_columns(
        rated="explode(takers)",
        surprise=f"battles * {win_prob} - wins",
        variance=f"battles * {win_prob} * (1 - {win_prob})",
        loss="(battles * (greatest(z, 0) + log1p(exp(-abs(z)))) - wins * z) / size(takers)",
    )
    entity_stats = (
        lineups.select(*contributions)
        .groupBy("rated")
        .agg(*aliased_columns(**sums("surprise", "variance", "loss")))
    )
    ratings_df = (
        trial_df.drop("loss")
        .withColumnRenamed("slope", "old_slope")
        .join(entity_stats, "rated")
        .select(
            "rated",
            "battles",
            "rating",
            *aliased_columns(
                loss="loss + rating * rating / 2",
                slope="surprise + rating",
                curvature="variance + 1",
                steps=f"array_append(slice(steps, 2, {len(_HISTORY_INDICES)}), step)",
                changes=f"array_append(slice(changes, 2, {len(_HISTORY_INDICES)}), surprise + rating - old_slope)",
            ),
        )
    )
    right_terms = [*(f"changes[{i}]" for i in _HISTORY_INDICES), "slope"]
    left_terms = [
        *(f"steps[{i}]" for i in _HISTORY_INDICES),
        *(f"changes[{i}] / curvature" for i in _HISTORY_INDICES),
    ]
    dot_products = ", ".join(
        f"sum({left} * {right})" for left in left_terms for right in right_terms
    )
    largest_step = "coalesce(max(abs(slope / curvature)), 0)"
    aggregates = aliased_columns(
        loss="sum(loss)", largest_step=largest_step, products=f"array({dot_products})"
    )
    ratings_df = materialize(ratings_df, "ratings")
    return ratings_df, ratings_df.agg(*aggregates).first().asDict()


def _compute_lbfgs_step(totals: dict, step_size: float) -> Column:
    """Return each rating's L-BFGS step: a linear combination of its gradient, past steps (s) and gradient differences (y)."""
    s_products, y_products = np.reshape(
        totals["products"], (2, len(_HISTORY_INDICES), len(_HISTORY_INDICES) + 1)
    )
    sy_diagonal = np.diag(s_products)
    yy_products = y_products[:, :-1]
    inv_hessian_scale = (
        sy_diagonal[-1] / yy_products[-1, -1] if sy_diagonal[-1] else 1.0
    )
    sy_upper = np.triu(s_products[:, :-1]) + np.diag(sy_diagonal == 0)
    y_coefficients = np.linalg.solve(sy_upper, s_products[:, -1])
    rhs = (
        inv_hessian_scale * y_products[:, -1]
        - (np.diag(sy_diagonal) + inv_hessian_scale * yy_products) @ y_coefficients
    )
    weights = step_size * np.concatenate(
        [
            np.linalg.solve(sy_upper.T, rhs),
            inv_hessian_scale * y_coefficients,
            [-inv_hessian_scale],
        ]
    )
    terms = "concat(steps, transform(array_append(changes, slope), change -> change / curvature))"
    weighted_terms = f"zip_with({terms}, array({', '.join(f'{weight!r}D' for weight in weights.tolist())}), (a, b) -> a * b)"
    return F.expr(f"aggregate({weighted_terms}, 0D, (total, term) -> total + term)")

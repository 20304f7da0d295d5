"""Logistic regression that predicts duplicates from track and artist overlap, trained on curator labels."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

from kindred.functions.sets import jaccard
from kindred.operators.catalog import describe_sets
from kindred.operators.distinct_sets import score
from kindred.operators.scoring import get_sets_for_pairs
from kindred.plans.joins import lookup_join_both_sides
from kindred.plans.scratch import materialize
from kindred.sources import files

WEIGHT_NAMES = ("intercept", "jaccard", "artist_jaccard")

# Loss = mean log loss + L2_PENALTY * sum of squared weights, including the intercept.
L2_PENALTY = 1e-4

# Training stops when no weight would change by more than this.
CONVERGENCE_TOLERANCE = 1e-3


def add_pair_features(
    pairs: DataFrame, playlists: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add `jaccard` and `artist_jaccard` to the pairs (`pid_a`, `pid_b`) of known playlists."""
    sets = materialize(get_sets_for_pairs(pairs, playlists))
    sets_with_artists = sets.join(
        describe_sets(sets, catalog).select("pid", "artists").hint("merge"), "pid"
    )
    scored = score(lookup_join_both_sides(pairs, materialize(sets_with_artists), "pid"))
    return scored.select(
        *pairs.columns,
        "jaccard",
        jaccard("artists_a", "artists_b").alias("artist_jaccard"),
    )


def _log_odds(weights: Sequence[float]) -> Column:
    return F.expr(
        "{!r}D + {!r}D * jaccard + {!r}D * artist_jaccard".format(*map(float, weights))
    )


def _compute_loss_gradient_hessian(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian at `weights` in a single aggregation."""
    feature_exprs = ["1D", "jaccard", "artist_jaccard"]

    def weighted_mean(expr: str) -> str:
        return f"coalesce(sum(count * {expr}) / sum(count), 0D)"

    loss, gradient, hessian = (
        examples.withColumn("odds", _log_odds(weights))
        .selectExpr("*", "1 / (1 + exp(-odds)) AS chance")
        .selectExpr(
            weighted_mean(
                "(greatest(odds, 0) - label * odds + log1p(exp(-abs(odds))))"
            ),
            f"array({', '.join(weighted_mean(f'(chance - label) * {x}') for x in feature_exprs)})",
            f"array({', '.join(weighted_mean(f'chance * (1 - chance) * {x} * {y}') for x in feature_exprs for y in feature_exprs)})",
        )
        .first()
    )
    return loss, np.array(gradient), np.reshape(hessian, (3, 3))


def train(
    features: DataFrame, path: str, penalty: float = L2_PENALTY, max_steps: int = 50
) -> None:
    """Fit a logistic regression on the pairs with an `is_duplicate` label and save its weights as a JSON file.

    With only three weights, Newton's method needs a handful of passes where MLlib's optimizer needs
    dozens, and MLlib cannot penalize the intercept.
    """
    labeled = features.filter("is_duplicate IS NOT NULL")
    examples = materialize(
        labeled.groupBy(
            "jaccard", "artist_jaccard", F.expr("int(is_duplicate) AS label")
        ).count()
    )
    weights = np.zeros(3)
    step = np.zeros(3)
    best_loss = np.inf
    for _ in range(max_steps):
        trial_weights = weights - step
        loss, gradient, hessian = _compute_loss_gradient_hessian(
            examples, trial_weights
        )
        loss += penalty * trial_weights @ trial_weights
        if loss > best_loss:
            step /= 2
        else:
            weights, best_loss = trial_weights, loss
            step = np.linalg.solve(
                hessian + 2 * penalty * np.eye(3), gradient + 2 * penalty * weights
            )
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            break
    else:
        raise RuntimeError(f"the weights did not settle in {max_steps} steps")
    files.publish_text(
        features.sparkSession,
        path,
        json.dumps(dict(zip(WEIGHT_NAMES, (weights - step).tolist()))),
    )


def with_probability(features: DataFrame, path: str) -> DataFrame:
    """Add the predicted duplicate `probability`, using the weights saved at `path`."""
    weights = json.loads(files.read_text(features.sparkSession, path))
    return features.withColumn(
        "probability",
        1 / (1 + exp(-_log_odds([weights[name] for name in WEIGHT_NAMES]))),
    )

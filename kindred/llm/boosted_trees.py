"""Histogram-based gradient-boosted decision trees for binary classification (Friedman, 2001; Ke et al., 2017).

The trees are oblivious: all nodes at a level use the same split (Prokhorenkova et al., 2018). A task can
therefore apply a tree to all its rows with one vectorized comparison per level.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: the number of `trees`, their `depth`, the `learning_rate` and `l2` regularization.

    Each tree is fit on about `rows_per_tree` rows, sampled in proportion to their absolute residuals, and on
    a fraction `feature_share` of the features, so that no single feature dominates the model.
    """

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.2
    l2: float = 10.0
    rows_per_tree: int = 5_000
    feature_share: float = 0.3


class Tree(NamedTuple):
    """An oblivious decision tree. At each level, `feature > threshold` gives the next bit of a row's leaf index."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray


def predict_log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Predict the log-odds of the positive class for each row of features."""
    columns = np.ascontiguousarray(rows.T, np.float32)
    log_odds = np.zeros(len(rows))
    for features, thresholds, leaves in trees:
        leaf_indices = np.zeros(len(rows), np.min_scalar_type(len(leaves)))
        for feature, threshold in zip(features, thresholds):
            leaf_indices += leaf_indices + (columns[feature] > threshold).view(np.uint8)
        log_odds += leaves.take(leaf_indices)
    return log_odds


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> Tree:
    """Grow a tree greedily by Newton gain, with bin indices as thresholds. `bins` has one row per feature."""
    leaf_indices, splits = np.zeros(bins.shape[1], np.intp), []
    for level in range(config.depth):
        histogram_indices, shape = bins + leaf_indices * _NUM_BINS, (
            len(bins),
            -1,
            _NUM_BINS,
        )
        grad_sum, hess_sum = (
            np.array(
                [
                    np.bincount(row, values, _NUM_BINS << level)
                    for row in histogram_indices
                ]
            )
            .reshape(shape)
            .cumsum(2)
            for values in (gradients, hessians)
        )
        gain = grad_sum**2 / (hess_sum + config.l2)
        gain += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + config.l2
        )
        feature, split_bin = divmod(gain.sum(1).argmax(), _NUM_BINS)
        splits.append((feature, split_bin))
        leaf_indices = 2 * leaf_indices + (bins[feature] > split_bin)
    grad_sum, hess_sum = (
        np.bincount(leaf_indices, values, 1 << config.depth)
        for values in (gradients, hessians)
    )
    return Tree(
        *np.array(splits).T, -config.learning_rate * grad_sum / (hess_sum + config.l2)
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: the midpoints between each quantile and the next larger value."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[np.linspace(0, len(values) - 1, _NUM_BINS).astype(int)]
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> list[Tree]:
    """Fit trees deterministically by minimizing logistic loss. Requires at least one row and finite features."""
    columns = np.ascontiguousarray(rows.T, np.float32)
    rng = np.random.default_rng(0)
    edges = np.array([_bin_edges(column) for column in columns], np.float32)
    bins = np.array(
        [
            np.searchsorted(upper_edges, column).astype(np.uint8)
            for upper_edges, column in zip(edges, columns)
        ]
    )
    trees = []
    margins = np.zeros(len(rows), np.float32)
    for _ in range(config.trees):
        probs = (1 + np.tanh(margins / 2)) / 2
        abs_residuals = np.abs(probs - labels) + 1e-4
        sample_rates = np.minimum(
            1, abs_residuals * (config.rows_per_tree / abs_residuals.sum())
        )
        sampled_rows = np.flatnonzero(rng.random(len(rows), np.float32) < sample_rates)
        sampled_features = rng.permutation(len(columns))[
            : max(1, round(config.feature_share * len(columns)))
        ]
        probs = probs[sampled_rows].astype(float)
        weights = 1 / sample_rates[sampled_rows]
        gradients = weights * (probs - labels[sampled_rows])
        hessians = weights * probs * (1 - probs)
        tree = _grow_tree(
            np.array(
                [bins[feature].take(sampled_rows) for feature in sampled_features]
            ),
            gradients,
            hessians,
            config,
        )
        trees.append(
            Tree(
                sampled_features[tree.features],
                edges[sampled_features[tree.features], tree.thresholds],
                tree.leaves,
            )
        )
        margins += predict_log_odds(trees[-1:], columns.T)
    return trees

"""A quality classifier trained on pairwise preferences (Bradley and Terry, Biometrika 1952).

A document's Bradley-Terry strength is linear in its features. The probability that one document is
preferred to another is the sigmoid of their strength difference. Preferences only determine a ranking,
so the classification threshold is then set at a quantile of the corpus's strength distribution.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, exp, expr, floor, lit, xxhash64

from kindred.llm.arrays import matrix_to_list_array, lengths_to_offsets
from kindred.llm.documents import prepare_for_python_tasks, select_id_and_text
from kindred.llm.quality_features import features, measures
from kindred.llm.words import map_chunks
from kindred.plans.joins import broadcast_if_small

# Bin width of the strength histogram. Features are bounded, so the number of bins stays small.
_BIN_WIDTH = 1 / 64

_PAIRS_PER_BLOCK = 8192
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear ranker that keeps documents with strength >= `cut`. If `weights` is None, all strengths are 0."""

    weights: np.ndarray | None
    cut: float = 0.0

    def strength(self, text: Column | str) -> Column:
        """Compute the Bradley-Terry strength of the full text, treating null as empty."""
        weights = self.weights
        if weights is None:
            return lit(0.0)

        @arrow_udf("double")
        def compute_strength(texts: pa.Array) -> pa.Array:
            return map_chunks(
                lambda chunk: pa.array(
                    (features(measures(chunk)) * weights).sum(axis=1)
                ),
                texts,
            )

        # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
        return compute_strength.asNondeterministic()(text)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is preferred to one at the threshold. Texts scoring >= 0.5 are kept."""
        return 1 / (1 + exp(self.cut - self.strength(text)))


def _clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one boolean `good` per `doc_id`, dropping nulls and ids with conflicting labels."""
    grouped = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        expr("bigint(doc_id) AS doc_id")
    )
    doc_labels = grouped.agg(
        expr("min(quality > 0) AS good"), expr("max(quality > 0) AS ever_good")
    )
    return doc_labels.filter("good = ever_good").drop("ever_good")


def build_preference_pairs(
    labels: DataFrame, max_labels: int = 8_000, min_pairs_per_doc: int = 5
) -> DataFrame:
    """Build (`winner`, `loser`) pairs that prefer documents with `quality` 1 over those with `quality` 0.

    Samples up to `max_labels` documents per class by id hash. Each appears in at least `min_pairs_per_doc` pairs.
    """
    hash_ordered = _clean_labels(labels).orderBy(xxhash64("doc_id"))
    ids_by_class = [
        hash_ordered.filter(condition).limit(max_labels).toArrow()["doc_id"].to_numpy()
        for condition in ("good", "NOT good")
    ]
    n_pairs = (
        min_pairs_per_doc * max(map(len, ids_by_class))
        if all(map(len, ids_by_class))
        else 0
    )
    rng = np.random.default_rng(0)
    pairs = pa.table(
        [rng.permutation(np.resize(ids, n_pairs)) for ids in ids_by_class],
        ["winner", "loser"],
    )
    return labels.sparkSession.createDataFrame(pairs)


def _minimise_logistic_loss(
    feature_matrix: np.ndarray, pairs: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise L2-regularised logistic loss, summed over (winner, loser) row index pairs, with Newton's method."""

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return np.subtract(*(feature_matrix @ weights)[pairs.T])

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(weights)).sum()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(feature_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        error_probs = np.exp(-np.logaddexp(0, compute_margins(weights)))
        for start in range(0, len(pairs), _PAIRS_PER_BLOCK):
            block = slice(start, start + _PAIRS_PER_BLOCK)
            differences = (
                feature_matrix[pairs[block, 0]] - feature_matrix[pairs[block, 1]]
            )
            block_probs = error_probs[block]
            weighted = differences * np.sqrt(block_probs * (1 - block_probs))[:, None]
            gradient -= block_probs @ differences
            hessian += weighted.T @ weighted
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    l2_penalty: float = 1.0,
) -> Ranker:
    """Fit a ranker on up to `max_pairs` (`winner`, `loser`) preference pairs, sampled by hash.

    Pairs with a null or unknown id are ignored, and documents are deduplicated by id. If no valid
    pairs remain, the ranker assigns every document the same strength.
    """
    non_null_pairs = preferences.selectExpr("bigint(winner)", "bigint(loser)").dropna()
    sampled_pairs = (
        non_null_pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    )
    pairs = np.column_stack([column.to_numpy() for column in sampled_pairs.columns])
    training_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    training_docs = select_id_and_text(docs).join(
        broadcast_if_small(training_ids, pairs.size), "doc_id", "left_semi"
    )
    metrics_udf = arrow_udf(
        lambda texts: map_chunks(
            lambda chunk: matrix_to_list_array(measures(chunk)), texts
        ),
        "array<float>",
    )
    doc_metrics = prepare_for_python_tasks(training_docs).select(
        "doc_id", metrics_udf("text").alias("measures")
    )
    metrics_table = (
        doc_metrics.groupBy("doc_id")
        .agg(F.max("measures").alias("measures"))
        .toArrow()
        .sort_by("doc_id")
    )

    ids = metrics_table["doc_id"].to_numpy()
    pairs = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)])
    if not len(pairs):
        return Ranker(None)
    feature_matrix = features(
        metrics_table["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1)
    )
    return Ranker(
        _minimise_logistic_loss(feature_matrix.astype(np.float64), pairs, l2_penalty)
    )


def calibrate_threshold(
    ranker: Ranker, docs: DataFrame, target: float | DataFrame
) -> Ranker:
    """Set the ranker's threshold at a strength quantile, using an exact histogram over all `docs`.

    `target` is either the fraction of documents to reject or a DataFrame of labels (`doc_id`, `quality`).
    With labels, the threshold minimises misclassifications. Documents of equal strength get the same prediction.
    """
    if ranker.weights is None:
        return ranker
    binned = prepare_for_python_tasks(select_id_and_text(docs)).withColumn(
        "bin", floor(ranker.strength("text") / _BIN_WIDTH)
    )
    if isinstance(target, DataFrame):
        labelled = binned.join(_clean_labels(target), "doc_id", "left")
    else:
        labelled = binned.selectExpr("*", "boolean(null) AS good")
    histogram = labelled.groupBy("bin").agg(
        count("*"), expr("count_if(good) - count_if(NOT good)")
    )
    bins, counts, net_positives = (
        column.to_numpy() for column in histogram.toArrow().sort_by("bin").columns
    )
    if not len(bins):
        return ranker
    # Threshold i rejects the first i bins. For robustness, break ties towards the midpoint of the best thresholds.
    thresholds = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    costs = (
        lengths_to_offsets(net_positives)
        if isinstance(target, DataFrame)
        else np.abs(lengths_to_offsets(counts) - target * counts.sum())
    )
    best = thresholds[costs == costs.min()]
    return replace(
        ranker,
        cut=float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()] * _BIN_WIDTH),
    )


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Ranker:
    """Train a ranker on preference pairs built from binary labels, then calibrate its threshold on those labels."""
    return calibrate_threshold(
        fit_ranker(docs, build_preference_pairs(labels)), docs, labels
    )


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` label (1 if score >= 0.5, otherwise 0).

    Scores depend only on the text, and null text is treated as empty. Rows with null or duplicate
    ids are scored normally. Extra columns are ignored.
    """
    scored = prepare_for_python_tasks(select_id_and_text(docs)).select(
        "doc_id", ranker.score("text").alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def drop_low_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Keep rows with a quality score of at least 0.5, preserving all columns."""
    return prepare_for_python_tasks(docs).filter(ranker.score("text") >= 0.5)

"""Jobs that compute the ground-truth similar pairs of a corpus and evaluate the index against them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kindred.operators.distinct_sets import DistinctSets
from kindred.operators.evaluation import banding_columns, compute_pair_metrics
from kindred.operators.exact_join import find_exact_pairs
from kindred.operators.search import find_pairs_via_index
from kindred.operators.updates import get_latest_updates, compute_pair_changes
from kindred.plans.scratch import materialize, observe_metrics
from kindred.settings import THRESHOLD
from kindred.sources.pair_files import PAIR_SCHEMA, ground_truth_folder, write_pairs
from kindred.sources.stored_index import Index
from kindred.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def save_ground_truth(
    corpus: DistinctSets, root_dir: str, threshold: float = THRESHOLD
) -> dict[str, int]:
    """Save all similar pairs as CSV in `root_dir/ground_truth_<threshold>`, overwriting only that directory.

    Returns the counts of `playlists` compared and `pairs` found.
    """
    pairs, observation = observe_metrics(
        find_exact_pairs(corpus, threshold), pairs="count(*)"
    )
    write_pairs(pairs, ground_truth_folder(root_dir, threshold))
    counts = {"playlists": corpus.list_count, **observation.get}
    log.info("ground truth at threshold %s: %s", threshold, counts)
    return counts


def found_pairs(
    corpus: DistinctSets, index: Index, threshold: float = THRESHOLD
) -> DataFrame:
    """Query the index for every playlist and filter candidates by exact similarity. `corpus` must have signatures."""
    return find_pairs_via_index(
        corpus, index.read(), corpus.playlists, threshold, index.banding
    )


def evaluate_index(
    corpus: DistinctSets,
    index: Index,
    true_pairs: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row with the settings and the index's precision, recall and F1 against `true_pairs`."""
    metrics = compute_pair_metrics(found_pairs(corpus, index, threshold), true_pairs)
    return metrics.selectExpr(
        f"{float(threshold)!r}D AS threshold", *banding_columns(index.banding), "*"
    )


def pair_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table of similar pairs that supports upserts."""
    return VersionedTable(spark, path, PAIR_SCHEMA, key=["pid_a", "pid_b"])


def refresh_pairs(
    pairs: VersionedTable,
    playlists: DataFrame,
    updates: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Incrementally update the stored pairs of `playlists` from a change feed and return the changed pairs."""
    latest_updates = materialize(
        get_latest_updates(updates).select("pid", "deleted", "tracks")
    )
    changes = materialize(
        compute_pair_changes(pairs.read(), playlists, latest_updates, threshold)
    )
    upserts = changes.filter("new_jaccard IS NOT NULL").selectExpr(
        "pid_a", "pid_b", "new_jaccard AS jaccard"
    )
    pairs.upsert(upserts, retires=changes)
    pairs.compact_if_fragmented()
    return changes

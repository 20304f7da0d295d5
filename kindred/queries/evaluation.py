"""Queries for evaluating the LSH index against ground truth and tuning its parameters."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.sets import safe_divide
from kindred.jobs.end_to_end import EndToEndPipeline
from kindred.jobs.ground_truth import evaluate_index, found_pairs, save_ground_truth
from kindred.jobs.index import build_index, build_index_from_signatures
from kindred.operators import evaluation
from kindred.operators.distinct_sets import DistinctSets
from kindred.operators.drift import recall_by_day
from kindred.plans.scratch import materialize_with_count, new_scratch_path
from kindred.queries.inputs import load_eligible_playlists, load_eligible_sets
from kindred.settings import DEFAULT_BANDING, NUM_HASHES, THRESHOLD, Banding
from kindred.sources import files
from kindred.sources.database import DatabaseIndex, get_database_url
from kindred.sources.pair_files import ground_truth_folder, read_pair_ids
from kindred.sources.staging import stage_corpus, stage_files, stage_pair_lines
from kindred.sources.stored_index import StoredIndex
from kindred.sources.tables import read_table

log = logging.getLogger(__name__)


def _build_eligible_sets_and_index(
    playlists: DataFrame,
) -> tuple[DistinctSets, StoredIndex]:
    """Return the size-filtered sets and a new index of the full corpus, reading and MinHashing it only once."""
    corpus = DistinctSets.of(playlists, NUM_HASHES)
    index = StoredIndex(
        playlists.sparkSession, new_scratch_path(playlists.sparkSession, "index")
    )
    build_index_from_signatures(corpus, index)
    return corpus.long_enough(), index


def _get_found_and_truth_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs found by a new full-corpus index and the saved ground truth for the default threshold."""
    truth_dir = f"{stage_pair_lines(read_table(spark, data_dir, 'pair_lines'))}/pairs_{THRESHOLD}"
    files.make_folder(spark, truth_dir)
    return found_pairs(
        *_build_eligible_sets_and_index(read_table(spark, data_dir, "playlists"))
    ), read_pair_ids(spark, truth_dir)


def evaluate_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the stored index against newly generated ground truth."""
    playlists = stage_corpus(read_table(spark, data_dir, "playlists"))
    truth_root = new_scratch_path(spark, "truth")
    corpus, index = _build_eligible_sets_and_index(playlists)
    save_ground_truth(corpus, truth_root)
    return evaluate_index(
        corpus, index, read_pair_ids(spark, ground_truth_folder(truth_root, THRESHOLD))
    )


def database_build_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the corpus to the existing index in a SQL database and evaluate pair search using that table."""
    db_index = DatabaseIndex(
        spark, get_database_url(spark), table="lsh_buckets_appended"
    )
    db_index.replace(read_table(spark, data_dir, "lsh_buckets"))
    build_index(read_table(spark, data_dir, "playlists"), db_index)
    entries, entry_count = materialize_with_count(db_index.read())
    report = evaluation.compute_index_recall(
        load_eligible_sets(spark, data_dir, NUM_HASHES), entries
    )
    return report.selectExpr(f"{entry_count}L AS entries", "*")


def recall_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily recall of an up-to-date index and a static index to determine when to rebuild."""
    return recall_by_day(
        read_table(spark, data_dir, "playlists"),
        read_table(spark, data_dir, "playlist_updates"),
    )


def evaluate_saved_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of a stored index against stale pair files with malformed records."""
    return evaluation.compute_pair_metrics(*_get_found_and_truth_pairs(spark, data_dir))


def eval_pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pairs as true positives, false positives or false negatives against the saved pair files."""
    return evaluation.classify_pairs(*_get_found_and_truth_pairs(spark, data_dir))


def slices_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable pipeline on the slice files: extraction, index build, ground truth and evaluation."""
    source_dir, _ = stage_files(
        read_table(spark, data_dir, "slice_files"), "file_name", "body"
    )
    return EndToEndPipeline(spark, source_dir, new_scratch_path(spark, "report")).run()


def eval_missed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar pairs that the default banding misses (false negatives)."""
    return evaluation.find_missed_pairs(load_eligible_playlists(spark, data_dir))


def pair_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of exact Jaccard scores over all eligible pairs to help choose a threshold."""
    return evaluation.score_histogram(load_eligible_playlists(spark, data_dir))


def eval_recall_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed recall in each score bin with the theoretical LSH S-curve."""
    return evaluation.recall_by_score(load_eligible_playlists(spark, data_dir))


def eval_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds from 0.3 to 0.9 without recomputing the ground truth for each."""
    return evaluation.recall_by_threshold(
        load_eligible_playlists(spark, data_dir), [i / 10 for i in range(3, 10)]
    )


def eval_banding_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate counts, precision and recall for three banding configurations on the same signatures."""
    bandings = [Banding(16, 8), Banding(32, 4), Banding(64, 2)]
    return evaluation.compare_bandings(
        load_eligible_playlists(spark, data_dir), bandings
    ).drop("banding_id")


def eval_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate counts and recall for the default banding across five sets of seeds."""
    bandings = [
        replace(DEFAULT_BANDING, first_seed=run * NUM_HASHES) for run in range(5)
    ]
    report = evaluation.compare_bandings(
        load_eligible_playlists(spark, data_dir), bandings
    )
    return report.selectExpr("banding_id AS run", "candidates", "tp", "fn", "recall")


def eval_size_filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spurious pairs that short playlists add when the size filter is disabled."""
    return evaluation.measure_size_filter_effect(
        read_table(spark, data_dir, "playlists")
    )


def minhash_error_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure MinHash estimation error on similar pairs for signature lengths 64, 128 and 256."""
    return evaluation.measure_minhash_errors(
        load_eligible_playlists(spark, data_dir), [64, 128, 256]
    )


def banding_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the banding that minimizes index size with at least 90% expected recall on this corpus."""
    return evaluation.choose_banding(load_eligible_playlists(spark, data_dir))


def eval_sampled_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and retrieved neighbours for a 10% random sample of playlists and log the estimated recall."""
    counts = evaluation.compute_sampled_recall(load_eligible_playlists(spark, data_dir))
    recall = counts.agg(
        safe_divide(F.sum("found_neighbours"), F.sum("true_neighbours"))
    ).first()[0]
    log.info("estimated recall: %.3f", recall)
    return counts

"""Queries for finding and scoring similar pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from kindred.functions.sets import item_set, words
from kindred.jobs.ground_truth import pair_table, refresh_pairs, save_ground_truth
from kindred.jobs.index import save_signatures
from kindred.operators import long_tables
from kindred.operators.catalog import compute_hybrid_scores, find_pairs_by_recording
from kindred.operators.distinct_sets import DistinctSets, eligible
from kindred.operators.exact_join import find_containment_pairs, find_exact_pairs
from kindred.operators.lsh_join import (
    find_candidate_pairs,
    find_estimated_pairs,
    find_lsh_pairs,
)
from kindred.operators.scoring import estimate_pairs, score_pairs
from kindred.operators.search import find_pairs_via_index
from kindred.plans.partitioning import (
    repartition_if_few_files,
    with_column_computed_once,
)
from kindred.plans.scratch import new_scratch_path
from kindred.queries.inputs import load_eligible_playlists, load_eligible_sets
from kindred.settings import MIN_ENTRIES, NUM_HASHES, THRESHOLD, Banding
from kindred.sources.pair_files import ground_truth_folder, read_scored_pairs
from kindred.sources.staging import stage_corpus
from kindred.sources.tables import read_table

# Recall at a Jaccard similarity of exactly 0.5 is 98.6%, versus 6% with the default banding.
HIGH_RECALL_BANDING = Banding(bands=32, rows=3)


def jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each curator-reviewed pair."""
    scored_pairs = score_pairs(
        read_table(spark, data_dir, "pair_reviews"),
        read_table(spark, data_dir, "playlists"),
    )
    return scored_pairs.selectExpr(
        "review_id", "shared AS shared_tracks", "combined AS all_tracks", "jaccard"
    )


def minhash_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MinHash estimate and exact Jaccard similarity of each curator-reviewed pair."""
    estimates = estimate_pairs(
        read_table(spark, data_dir, "pair_reviews"),
        read_table(spark, data_dir, "playlists"),
    )
    return estimates.select("review_id", "agreeing", "estimate", "jaccard")


def ground_truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground truth pairs for the NDJSON corpus, write them to CSV and read them back."""
    corpus = DistinctSets.of(
        eligible(stage_corpus(read_table(spark, data_dir, "playlists")))
    )
    truth_root = new_scratch_path(spark, "truth")
    save_ground_truth(corpus, truth_root)
    return read_scored_pairs(spark, ground_truth_folder(truth_root, THRESHOLD))


def pairs_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all LSH candidate pairs for the default banding, before verification."""
    return find_candidate_pairs(load_eligible_playlists(spark, data_dir))


def pairs_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs with the default LSH banding, verified by exact Jaccard similarity."""
    return find_lsh_pairs(load_eligible_playlists(spark, data_dir))


def pairs_high_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs with high recall and no false positives, using more bands with fewer rows each."""
    return find_lsh_pairs(
        load_eligible_playlists(spark, data_dir), banding=HIGH_RECALL_BANDING
    )


def pairs_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs and estimate their scores from stored signatures, without using track lists."""
    signature_table = save_signatures(
        load_eligible_playlists(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return find_estimated_pairs(signature_table.read())


def pairs_via_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs using the existing stale index, scoring them on their current tracks."""
    corpus = load_eligible_sets(spark, data_dir, NUM_HASHES)
    return find_pairs_via_index(
        corpus, read_table(spark, data_dir, "lsh_buckets"), corpus.playlists
    )


def pairs_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored pairs and return those added, removed or rescored."""
    stored_pairs = pair_table(spark, new_scratch_path(spark, "pairs"))
    stored_pairs.replace(find_exact_pairs(load_eligible_sets(spark, data_dir)))
    playlists, updates = (
        read_table(spark, data_dir, name) for name in ("playlists", "playlist_updates")
    )
    return refresh_pairs(stored_pairs, playlists, updates)


def contained_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlists at least 90% contained in a larger one: truncated or extended copies that Jaccard may miss."""
    filtered_playlists = load_eligible_playlists(spark, data_dir).filter(
        size(item_set("tracks")) >= MIN_ENTRIES
    )
    return find_containment_pairs(DistinctSets.of(filtered_playlists)).selectExpr(
        "pid_a AS pid",
        "pid_b AS container_pid",
        "shared AS shared_tracks",
        "containment",
        "jaccard",
    )


def hybrid_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore pairs that meet the loose threshold by track overlap, artist overlap and audio similarity."""
    return compute_hybrid_scores(
        load_eligible_sets(spark, data_dir),
        read_table(spark, data_dir, "track_catalog"),
    )


def pairs_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all similar pairs, treating reissues of a recording as the same track."""
    return find_pairs_by_recording(
        load_eligible_sets(spark, data_dir),
        read_table(spark, data_dir, "track_catalog"),
    )


def pairs_from_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all similar playlist pairs from the `track_adds` event log."""
    pairs = long_tables.find_pairs_from_track_adds(
        read_table(spark, data_dir, "track_adds")
    )
    return pairs.selectExpr("pid_a", "pid_b", "int(shared) AS shared_tracks", "jaccard")


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar track pairs by playlist co-occurrence."""
    return long_tables.find_similar_tracks(read_table(spark, data_dir, "playlists"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of orders with similar part sets, using an exact similarity join on many small sets."""
    order_items = (
        read_table(spark, data_dir, "lineitem")
        .selectExpr("l_orderkey AS pid", "l_partkey AS item")
        .dropna()
    )
    return long_tables.find_exact_pairs_from_rows(order_items).selectExpr(
        "pid_a AS order_a", "pid_b AS order_b", "jaccard"
    )


def document_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate documents by their distinct words, using LSH on large sets with high-frequency items."""
    documents = repartition_if_few_files(
        read_table(spark, data_dir, "documents").withColumnRenamed("doc_id", "pid"),
        "pid",
    )
    tokenized_docs = with_column_computed_once(documents, "tracks", words("text"))
    return find_lsh_pairs(eligible(tokenized_docs)).toDF("doc_a", "doc_b", "jaccard")

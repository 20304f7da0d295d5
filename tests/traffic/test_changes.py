"""Tests for selecting the playlists affected by a change feed."""

from kindred.operators.distinct_sets import DistinctSets
from kindred.plans.joins import split_by_keys
from tests.support.compare import assert_same_rows, collect_rows
from tests.traffic.tables import TRACK_BYTES, make_stored_playlists


def test_filtering_corpus_by_many_pids_does_not_shuffle_tracks(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr("kindred.plans.joins.BROADCAST_ROWS", 100)
    corpus = DistinctSets.of(make_stored_playlists(spark, 1_000, 100))
    restricted = corpus.restricted_to(
        spark.range(1_200).selectExpr("nullif(id div 2 * 2, 0) AS pid")
    )
    assert_same_rows(restricted.lists.select("pid"), list(zip(range(2, 1_000, 2))))
    assert shuffled() < 1_000 * 100 * TRACK_BYTES / 5


def test_split_by_keys_preserves_rows_and_includes_all_matches_in_candidates(spark):
    df = spark.range(1_000).selectExpr("nullif(id div 2, 499) AS pid")
    candidate_df, unmatched_df = split_by_keys(df, spark.range(50).toDF("pid"))
    assert_same_rows(candidate_df.union(unmatched_df), collect_rows(df))
    assert candidate_df.filter("pid < 50").count() == 100 and unmatched_df.count() > 850

"""Tests for deduplicating playlists when there are too many duplicates to broadcast."""

from kindred.operators.distinct_sets import DistinctSets
from kindred.plans.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.traffic.tables import TRACK_BYTES, make_stored_playlists


def test_playlists_without_duplicates_are_not_shuffled(spark, shuffled, monkeypatch):
    corpus = DistinctSets.of(
        make_stored_playlists(spark, 1_000, 50, "if(id < 60, id div 2, id) || ' ' || n")
    )
    monkeypatch.setattr("kindred.plans.joins.BROADCAST_ROWS", 50)
    shuffled()
    sets = materialize(corpus.sets)
    assert shuffled() < TRACK_BYTES * corpus.item_count / 10
    expected = [
        *((pid, 2) for pid in range(0, 60, 2)),
        *((pid, 1) for pid in range(60, 1_000)),
    ]
    assert_same_rows(sets["set_id", "copies"], expected)

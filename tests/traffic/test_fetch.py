"""Tests for lookup joins on wide rows when there are too many keys to broadcast."""

from kindred.plans.joins import lookup_join
from tests.support.compare import assert_same_rows, collect_rows
from tests.traffic.tables import TRACK_BYTES, make_stored_playlists


def test_unmatched_rows_are_not_shuffled(spark, shuffled, monkeypatch):
    monkeypatch.setattr("kindred.plans.joins.BROADCAST_ROWS", 50)
    playlists = make_stored_playlists(spark, 2_000, 30)
    joined_df = lookup_join(spark.range(100).toDF("pid"), 100, {"pid": playlists})
    assert_same_rows(joined_df, collect_rows(playlists.filter("pid < 100")))
    assert shuffled() < 3 * 100 * 30 * TRACK_BYTES

"""Tests for shuffle volume when inverting a corpus to compare tracks by their playlists."""

from kindred.operators.long_tables import find_similar_tracks
from tests.support.compare import collect_rows
from tests.traffic.tables import TRACK_BYTES, make_stored_playlists


def test_track_names_are_shuffled_once(spark, shuffled, monkeypatch):
    monkeypatch.setattr("kindred.plans.joins.BROADCAST_ROWS", 1)
    playlists = make_stored_playlists(spark, 1_000, 50, "if(n <= 2, n, 100 * id + n)")
    assert collect_rows(find_similar_tracks(playlists).drop("track_a", "track_b")) == [
        (1_000, 1.0)
    ]
    assert shuffled() < 1.7 * 1_000 * 50 * TRACK_BYTES

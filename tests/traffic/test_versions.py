"""Tests for building daily corpus versions from a change feed."""

from kindred.operators.drift import build_daily_versions
from tests.traffic.tables import TRACK_BYTES, make_stored_playlists


def test_playlists_without_updates_are_not_shuffled(spark, shuffled):
    ts_exprs = [
        f"timestamp_seconds(5 * 86400) AS {name}"
        for name in ("modified_at", "received_at")
    ]
    updates = spark.range(1).selectExpr(
        "id AS update_id",
        "7L AS pid",
        "false AS deleted",
        "array('a') tracks",
        *ts_exprs,
    )
    versions = build_daily_versions(
        make_stored_playlists(spark, 1_000, 50), updates
    ).collect()
    assert shuffled() < 1_000 * 50 * TRACK_BYTES / 10
    for day, expected_length in ((4, 50), (5, 1)):
        snapshot = sorted(
            (row.pid, len(row.tracks))
            for row in versions
            if row.since <= day < row.until
        )
        assert snapshot == [
            (pid, expected_length if pid == 7 else 50) for pid in range(1_000)
        ]

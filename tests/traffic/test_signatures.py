"""Tests that incremental signature updates shuffle the added tracks rather than one signature per addition."""

from kindred.operators.lsh_join import signatures
from kindred.sources.staging import replay_as_stream
from kindred.sources.versioned import VersionedTable
from kindred.streaming.runner import StreamConfig
from kindred.streaming.upkeep import maintain_signatures, open_signature_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.traffic.tables import TRACK_BYTES, make_stored_playlists


def test_single_track_additions_are_not_shuffled_as_signatures(
    spark, tmp_path, shuffled
):
    playlists = make_stored_playlists(spark, 2_000, 1)
    additions = playlists.selectExpr(
        "pid", "explode(tracks) AS track_uri", "timestamp(null) AS added_at"
    )
    table = open_signature_table(spark, str(tmp_path / "table"))
    maintain_signatures(
        replay_as_stream(additions, batches=1),
        table,
        StreamConfig(str(tmp_path / "progress")),
    ).awaitTermination()
    assert shuffled() < 2_000 * 128
    assert not (tmp_path / "progress" / "state").exists()
    assert_same_rows(
        table.read().drop("last_added_at"), collect_rows(signatures(playlists))
    )


def test_read_after_upsert_does_not_shuffle_track_arrays(spark, tmp_path, shuffled):
    table = VersionedTable(
        spark, str(tmp_path), "pid bigint, tracks array<string>", key=["pid"]
    )
    old = make_stored_playlists(spark, 3_000, 20)
    new = make_stored_playlists(spark, 3_000, 1).filter("pid % 3 = 0")
    table.upsert(old)
    table.upsert(new)
    assert_same_rows(table.read(), collect_rows(old.filter("pid % 3 != 0").union(new)))
    assert shuffled() < 3_000 * 20 * TRACK_BYTES / 10

"""Tests for the state store configuration of streaming queries."""

import pytest
from kindred.sources.staging import replay_as_stream
from kindred.sources.tables import read_table
from kindred.streaming import runner, upkeep


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    table = upkeep.open_version_table(spark, str(tmp_path / "table"))
    feed = read_table(spark, odd_dir, "playlist_updates")
    query = upkeep.maintain_versions(
        replay_as_stream(feed, batches=1),
        table,
        runner.StreamConfig(str(tmp_path / "progress")),
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

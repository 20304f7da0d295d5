"""Tests for the scaling benchmark, which grows a corpus in stages."""

from kindred.jobs.scaling import measure_scaling
from kindred.sources import versioned
from tests.support.compare import collect_rows
from tests.traffic.tables import make_stored_playlists


def test_each_playlist_is_written_once_across_stages(spark, tmp_path, monkeypatch):
    written_counts = []
    original_write_shards = versioned.write_shards

    def write_shards_spy(df, row_count, *args):
        written_counts.append(row_count if "tracks" in df.columns else 0)
        return original_write_shards(df, row_count, *args)

    monkeypatch.setattr(versioned, "write_shards", write_shards_spy)
    duplicates = make_stored_playlists(spark, 10, 3, "n")
    report = measure_scaling(
        duplicates.filter("pid = 0"), duplicates, str(tmp_path / "times"), stages=(2, 1)
    )
    assert collect_rows(report.drop("build_ms", "naive_ms", "lsh_ms")) == [
        (2, 10, 9, 9, 9),
        (1, 5, 4, 4, 4),
    ]
    assert sum(written_counts) == 10

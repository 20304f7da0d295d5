"""Tests for batch job outputs and for resuming after an interruption."""

import json
import logging
from datetime import date
from itertools import accumulate
from pathlib import Path

import pytest

from kindred.jobs.corpus import deduplicate, flatten_documents
from kindred.jobs.end_to_end import EndToEndPipeline
from kindred.jobs.ground_truth import pair_table, refresh_pairs
from kindred.jobs.search import search_index
from kindred.queries.evaluation import eval_sampled_recall
from kindred.queries.inputs import create_index
from kindred.sources.tables import SCHEMAS, read_table
from kindred.streaming.runner import StreamConfig
from tests.support.brute_force import expected_for, find_similar_pairs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import make_track_range


def make_slice_json(*pids: int) -> str:
    tracks = [{"track_uri": track} for track in make_track_range("track", 0, 20)]
    return json.dumps({"playlists": [{"pid": pid, "tracks": tracks} for pid in pids]})


def get_modification_times(directory: Path, pattern: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob(pattern)
        if path.is_file()
    }


EDGE_CASE_FILE_NAMES = [
    f"{prefix}mpd.slice.json"
    for prefix in (
        "a b.",
        "a%20b.",
        "a+b.",
        "[*]:",
        "_",
        ".",
        "_hidden/",
        "deep/er/",
        "%2F",
    )
]
UNREADABLE_SLICES = {
    "empty.mpd.slice.json": b"",
    "cut.mpd.slice.json": b"{",
    "binary.mpd.slice.json": b"\xff",
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create an input directory with edge-case file names and synthetic unreadable slices."""
    contents = {
        name: make_slice_json(pid).encode()
        for pid, name in enumerate(EDGE_CASE_FILE_NAMES)
    } | UNREADABLE_SLICES
    for name, content in contents.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(content)
    return tmp_path / "in box"


def test_flatten_documents_reports_rejected_slices(spark, odd_dir, tmp_path):
    flatten_documents(
        read_table(spark, odd_dir, "slice_files"), str(tmp_path / "rejected")
    )
    rejected = [
        (name,)
        for name, records in expected_for(odd_dir).slices.items()
        if records is None
    ]
    assert_same_rows(spark.read.json(str(tmp_path / "rejected")), rejected)


def test_restarted_pipeline_skips_completed_stages(spark, tmp_path, monkeypatch):
    source_dir = tmp_path / "slices"
    work_dir = tmp_path / "work"
    (source_dir / "later").mkdir(parents=True)
    (source_dir / "mpd.slice.0.json").write_text(make_slice_json(1, 1))
    (source_dir / "later" / "mpd.slice.0.json").write_text(make_slice_json(2))

    def interrupt(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(EndToEndPipeline, "save_ground_truth", interrupt)
        EndToEndPipeline(spark, str(source_dir), str(work_dir)).run()
    for stage in ("extract", "build_index"):
        monkeypatch.setattr(
            EndToEndPipeline, stage, lambda _: pytest.fail("a finished stage ran again")
        )
    assert collect_rows(
        EndToEndPipeline(spark, str(source_dir), str(work_dir)).run()
    ) == [(2, 32, 1, 1, 1.0)]
    mtimes_before = get_modification_times(work_dir, "*")
    assert collect_rows(
        EndToEndPipeline(spark, str(source_dir), str(work_dir)).run()
    ) == [(2, 32, 1, 1, 1.0)]
    assert get_modification_times(work_dir, "*") == mtimes_before


def test_refresh_pairs_matches_full_recomputation(spark, odd_dir, tmp_path):
    expected = expected_for(odd_dir)
    table = pair_table(spark, str(tmp_path))
    old_pairs = [(*pair, score) for pair, score in expected.true_pairs.items()]
    table.replace(spark.createDataFrame(old_pairs, table.schema))
    refresh_pairs(
        table,
        read_table(spark, odd_dir, "playlists"),
        read_table(spark, odd_dir, "playlist_updates"),
    )
    recomputed = find_similar_pairs(expected.eligible_on(date.max), 0.5)
    assert_same_rows(
        table.read(), [(*pair, score) for pair, score in recomputed.items()]
    )


def test_search_reports_unknown_targets_and_candidate_counts(spark, odd_dir, tmp_path):
    expected = expected_for(odd_dir)
    playlists = read_table(spark, odd_dir, "playlists")
    search_index(
        read_table(spark, odd_dir, "search_requests"),
        playlists,
        create_index(playlists),
        reports=str(tmp_path),
    )
    unknown_targets = spark.read.json(
        str(tmp_path / "unknown_targets"), "request_id long, pid long"
    )
    candidates = spark.read.json(
        str(tmp_path / "candidates"), "pid long, candidates long"
    )
    pid_by_request = {
        row["request_id"]: row["pid"]
        for row in expected.table("search_requests")
        if row["pid"] is not None
    }
    assert_same_rows(
        unknown_targets,
        [
            (request_id, pid)
            for request_id, pid in pid_by_request.items()
            if pid not in expected.sets
        ],
    )
    known_pids = set(pid_by_request.values()) & expected.sets.keys()
    assert_same_rows(
        candidates,
        [
            (pid, len(expected.colliding_with(expected.sets[pid], pid)))
            for pid in known_pids
        ],
    )


def test_deduplicate_preserves_retained_rows_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    playlists = read_table(spark, odd_dir, "playlists")
    expected_rows = list(expected_for(odd_dir).dedup_corpus())
    deduplicate(playlists, str(tmp_path / "once"))
    deduplicated = spark.read.json(
        str(tmp_path / "once" / "corpus"), SCHEMAS["playlists"]
    )
    assert_same_rows(
        deduplicated,
        [
            row
            for row in collect_rows(playlists)
            if (row[0], row[0], True) in expected_rows
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "once" / "removed")),
        [row[:2] for row in expected_rows if not row[2]],
    )
    assert (
        deduplicate(deduplicated, str(tmp_path / "twice")).filter("NOT kept").isEmpty()
    )

"""Tests that key lookups in stored tables return exactly the matching rows with little extra I/O or shuffle."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from kindred.jobs.index import build_index
from kindred.jobs.search import search_index
from kindred.operators.distinct_sets import DistinctSets
from kindred.operators.lsh_join import build_index_entries
from kindred.operators.search import probe_index, score_index_candidates
from kindred.plans.pruning import lookup_rows
from kindred.queries.inputs import create_index, create_corpus_table
from kindred.sources.database import DatabaseIndex, get_database_url
from kindred.sources.shards import ShardLayout
from kindred.sources.staging import replay_as_stream
from kindred.sources.stored_index import BUCKET_COLUMNS, INDEX_SCHEMA, StoredIndex
from kindred.sources.versioned import VersionedTable
from kindred.streaming.matching import serve_search_requests, open_response_table
from kindred.streaming.runner import StreamConfig
from tests.support.compare import assert_same_rows

SCHEMA = "word string, id bigint, note array<string>"
TINY_SHARDS = ShardLayout(("word",), shard_rows=20, group_rows=3, then_by=("id",))


@pytest.fixture(params=["as a filter", "in tasks"])
def either_lookup(request, monkeypatch):
    if request.param == "in tasks":
        monkeypatch.setattr("kindred.plans.pruning.FILTER_KEYS", 0)
        monkeypatch.setattr("kindred.sources.shards.TASK_KEYS", 2)


def make_duplicate_playlists(spark, count: int):
    """Create playlists in consecutive pairs that have identical tracks."""
    return spark.range(count).selectExpr(
        "id AS pid", "array('a' || (id div 2), 'b' || (id div 2)) AS tracks"
    )


def test_lookup_matches_filter_after_appends_and_upserts(
    spark, tmp_path, either_lookup
):
    rng = random.Random(4)
    table = VersionedTable(spark, str(tmp_path / "a b%"), SCHEMA, ["id"], TINY_SHARDS)
    words = ["", " ", "é", "￿", "\U0001f600", "it's", "x" * 5000, *map(str, range(40))]
    initial_rows = [
        (rng.choice([*words, None]), i, rng.choice([None, [], ["a", None]]))
        for i in range(70)
    ]
    initial_rows += [("crowded", i, None) for i in range(100, 250)] + initial_rows[:5]
    for rows in (initial_rows[:10], [], initial_rows[10:]):
        table.append(spark.createDataFrame(rows, SCHEMA))
    new_rows = [("é", 3, ["moved"]), ("new", 101, None)]
    deleted_ids = range(3, 120, 2)
    table.upsert(
        spark.createDataFrame(new_rows, SCHEMA),
        retires=spark.createDataFrame(zip(deleted_ids), "id int"),
    )
    lookup_keys = [*words[:20], *words[:3], "crowded", "new", "absent"]
    actual = table.lookup(
        spark.createDataFrame(zip([*lookup_keys, None]), "word string"), 30
    )
    current_rows = [row for row in initial_rows if row[1] not in deleted_ids] + new_rows
    assert_same_rows(actual, [row for row in current_rows if row[0] in lookup_keys])


def test_lookup_scans_segments_written_without_shard_layout(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).append(
        spark.createDataFrame([("a", 1, []), ("b", 2, [])], SCHEMA)
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA, layout=TINY_SHARDS)
    table.append(spark.createDataFrame([("a", 3, [])], SCHEMA))
    assert_same_rows(
        lookup_rows(table, ["word"], [("a",)]), [("a", 1, []), ("a", 3, [])]
    )


def test_hot_key_is_split_across_shards(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        layout=ShardLayout(("word",), shard_rows=500, then_by=("id",)),
    )
    table.replace(
        spark.range(9_000).selectExpr(
            "if(id % 3 = 0, 'crowded', string(id)) AS word", "id"
        )
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(tmp_path).rglob("*.parquet")
        )
        < 1_000
    )
    assert lookup_rows(table, ["word"], [("crowded",), ("1",)]).count() == 3_001


def test_lookup_handles_arbitrary_band_ids_and_bucket_hashes(
    spark, tmp_path, either_lookup
):
    bucket_hashes = ["", "-1", "no hex", "F" * 40, "f" * 32, "0" * 32]
    entries = [
        (band, bucket_hash, 7)
        for band in (-3, 0, 15, 99)
        for bucket_hash in bucket_hashes
    ]
    index = StoredIndex(spark, str(tmp_path))
    index.replace(spark.createDataFrame(entries, INDEX_SCHEMA))
    assert_same_rows(
        lookup_rows(index, BUCKET_COLUMNS, [entry[:2] for entry in entries[1:]]),
        entries[1:],
    )


def test_probe_reads_small_fraction_of_large_index(spark, tmp_path):
    targets = DistinctSets.of(
        make_duplicate_playlists(spark, 400).filter("pid % 2 = 0"), 128
    )
    index = StoredIndex(spark, str(tmp_path))
    size = 5_000_000
    filler_entries = spark.range(size).selectExpr(
        "int(id % 16) AS band_id", "md5(string(id)) AS bucket_hash", "-1 - id AS pid"
    )
    index.replace(filler_entries.union(build_index_entries(targets.lists)))
    match_counts = probe_index(targets, index).groupBy("set_a", "pid_b").count()
    assert_same_rows(match_counts, [(pid, pid, 16) for pid in range(0, 400, 2)])
    assert 0 < index.table.rows_read.value < size / 6
    one_bucket = lookup_rows(
        index, BUCKET_COLUMNS, [(0, filler_entries.first().bucket_hash)]
    )
    assert len(one_bucket.inputFiles()) == 1 < len(index.read().inputFiles())


def test_candidates_over_broadcast_limit_are_fetched_without_shuffling_corpus(
    spark, tight_limits
):
    corpus = create_corpus_table(make_duplicate_playlists(spark, 20_000))
    index = create_index(corpus.read())
    queries = DistinctSets.of(make_duplicate_playlists(spark, 40), 128)
    scored = score_index_candidates(queries, index, corpus)
    assert sorted(scored.collect()) == [(pid // 2 * 2, pid, 1.0) for pid in range(40)]
    assert corpus.rows_read.value <= 40 * corpus.layout.group_rows
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "join_piece" in plan and not re.search(
        r"FileScan parquet \[[^]]*\btracks#", plan
    )


def test_rows_read_per_request_batch_do_not_grow_with_corpus_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kindred.plans.pruning.FILTER_KEYS", 0)
    requests = spark.range(10).selectExpr(
        "id AS request_id", "4 * id AS pid", "cast(null AS array<string>) AS tracks"
    )
    rows_read = []
    for size in (10_000, 80_000):
        corpus = create_corpus_table(make_duplicate_playlists(spark, size))
        responses = open_response_table(spark, f"{tmp_path}/answers{size}")
        index = create_index(corpus.read())
        stream_config = StreamConfig(f"{tmp_path}/progress{size}")
        serve_search_requests(
            replay_as_stream(requests, batches=1),
            corpus,
            index,
            responses,
            stream_config,
        ).awaitTermination()
        assert_same_rows(
            responses.read(), [(i, "ok", 1, 4 * i + 1, 1.0) for i in range(10)]
        )
        rows_read.append((corpus.rows_read.value, index.table.rows_read.value))
    assert all(0 < large < 1.3 * small for small, large in zip(*rows_read))


def test_database_index_looks_up_large_batch_without_full_scan(spark, monkeypatch):
    database = DatabaseIndex(spark, get_database_url(spark), table="looked_into")
    playlists = make_duplicate_playlists(spark, 100)
    build_index(playlists, database, fresh=True)
    monkeypatch.setattr(
        DatabaseIndex, "read", lambda _: pytest.fail("the whole table was read")
    )
    hits = search_index(
        spark.range(30).selectExpr("id AS request_id", "2 * id AS pid"),
        playlists,
        database,
    )
    assert_same_rows(hits, [(i, 2 * i + 1, 1.0, 1) for i in range(30)])

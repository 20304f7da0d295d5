"""Tests for versioned tables, the stored index and file formats."""

from contextlib import closing
from pathlib import Path

import pytest

from kindred.jobs import index as jobs
from kindred.jobs.corpus import corpus_table, merge_updates
from kindred.sources import files
from kindred.sources.database import DatabaseIndex, get_database_url
from kindred.sources.stored_index import INDEX_SCHEMA, StoredIndex
from kindred.sources.tables import SCHEMAS
from kindred.sources.versioned import MicroBatch, VersionedTable
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import MIDNIGHT


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), "id bigint, value string", key=["id"]
    )


def rows(table, *values):
    return table.spark.createDataFrame(list(values), table.schema)


def test_table_applies_appends_and_upserts_once_per_batch(table):
    assert table.version == 0 and collect_rows(table.read()) == []
    table.append(
        rows(table, (1, "old"), (1, "old too"), (2, "kept"), (3, "deleted")),
        MicroBatch("feed", 0),
    )
    snapshot_df = table.read()
    table.upsert(
        rows(table, (1, "new")),
        retires=rows(table, (1, None), (3, None)),
        batch=MicroBatch("feed", 1),
    )
    table.append(rows(table, (4, "replayed")), MicroBatch("feed", 1))
    table.append(rows(table, (3, "back")), MicroBatch("other feed", 0))
    assert table.version == 3
    assert_same_rows(table.read(), [(1, "new"), (2, "kept"), (3, "back")])
    assert snapshot_df.count() == 4


def test_interrupted_write_preserves_previous_version(table, monkeypatch):
    table.replace(rows(table, (1, "old")))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish_text", raise_interrupt)
        table.replace(rows(table, (1, "lost")))
    assert collect_rows(table.read()) == [(1, "old")]
    table.replace(rows(table, (1, "new")))
    assert collect_rows(table.read()) == [(1, "new")]


def test_merge_reports_change_counts_and_is_idempotent(spark, tmp_path):
    corpus = corpus_table(spark, str(tmp_path))
    corpus.replace(rows(corpus, *((pid, "old", ["a"], None) for pid in (1, 2, 3))))
    feed = [
        (n, pid, pid == 2, None, ["b"], MIDNIGHT, MIDNIGHT)
        for n, pid in enumerate([1, 2, 1, 2])
    ]
    feed += [
        (8, 4, False, "new", None, MIDNIGHT, MIDNIGHT),
        (9, 5, True, None, None, MIDNIGHT, MIDNIGHT),
    ]
    updates = spark.createDataFrame(feed, SCHEMAS["playlist_updates"])
    assert merge_updates(corpus, updates) == {
        "inserted": 1,
        "replaced": 1,
        "deleted": 1,
    }
    merge_updates(corpus, updates)
    assert_same_rows(
        corpus.read(),
        [(1, None, ["b"], 2), (3, "old", ["a"], None), (4, "new", None, 8)],
    )


def test_database_load_truncates_table_and_recovers_from_duplicate_insert(
    spark, monkeypatch
):
    entries = spark.createDataFrame(
        [(0, "ab", 1), (0, "ab", 1), (3, "cd", -(2**63))], INDEX_SCHEMA
    )
    database = DatabaseIndex(spark, get_database_url(spark), connections=2)
    original_replace = DatabaseIndex.replace
    pending_duplicates = [entries]

    def replace_and_duplicate_once(self, df):
        original_replace(self, df)
        if pending_duplicates:
            self.append(pending_duplicates.pop())

    monkeypatch.setattr(DatabaseIndex, "replace", replace_and_duplicate_once)
    assert_same_rows(
        jobs.load_database(entries, database),
        [(0, 2, 1, 1, 1, 1), (3, 1, 1, 1, -(2**63), -(2**63))],
    )
    assert_same_rows(database.read(), collect_rows(entries))


def test_database_table_preserves_index_across_reloads(spark):
    database = DatabaseIndex(spark, get_database_url(spark), table="keyed")
    for _ in range(2):
        database.replace(spark.createDataFrame([(0, "ab", 1)], INDEX_SCHEMA))
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        keys = connection.getMetaData().getIndexInfo(None, None, "KEYED", False, True)
        assert [keys.getString("COLUMN_NAME") for _ in iter(keys.next, False)] == [
            "band_id",
            "bucket_hash",
        ]


def test_table_deletes_only_superseded_directories_it_wrote(table):
    VersionedTable(table.spark, table.path, table.schema).replace(
        rows(table, (1, "of an earlier run"))
    )
    data_dir = Path(table.path, "data")
    [previous_run_dir] = data_dir.iterdir()
    table.replace(rows(table, (1, "superseded")))
    table.replace(rows(table, (1, "retired"), (2, "kept")))
    table.upsert(rows(table, (3, "new")), retires=rows(table, (1, None)))
    assert [table.free_superseded(), table.free_superseded()] == [1, 0]
    assert previous_run_dir.exists() and len(list(data_dir.iterdir())) == 4
    assert_same_rows(table.read(), [(2, "kept"), (3, "new")])


def test_compaction_bounds_streaming_table_growth(table, monkeypatch):
    monkeypatch.setattr("kindred.sources.versioned.MOST_SEGMENTS", 1)
    for batch_number in range(6):
        table.upsert(rows(table, (1, str(batch_number))))
        table.compact_if_fragmented(free_earlier=True)
    assert len(list(Path(table.path, "data").iterdir())) == 3
    assert collect_rows(table.read()) == [(1, "5")]


def test_batch_upserts_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("kindred.sources.versioned.MOST_SEGMENTS", 1)
    corpus = corpus_table(spark, str(tmp_path / "corpus"))
    index = StoredIndex(spark, str(tmp_path / "index"))
    for pid in (1, 2):
        updates = spark.createDataFrame(
            [(0, pid, False, None, ["a"], MIDNIGHT, MIDNIGHT)],
            SCHEMAS["playlist_updates"],
        )
        merge_updates(corpus, updates)
        jobs.upsert_index(updates, index)
    for stored_df, expected_count in ((corpus.read(), 2), (index.read(), 32)):
        assert (
            len({Path(path).parent for path in stored_df.inputFiles()}),
            stored_df.count(),
        ) == (1, expected_count)

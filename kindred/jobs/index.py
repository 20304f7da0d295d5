"""Jobs that build and maintain the stored index. Each job commits its changes atomically."""

import logging

from pyspark.sql import DataFrame

from kindred.operators.diagnostics import band_summary
from kindred.operators.distinct_sets import DistinctSets
from kindred.operators.lsh_join import (
    build_index_entries,
    compute_playlist_signatures,
    signatures,
)
from kindred.operators.updates import get_latest_updates
from kindred.plans.scratch import materialize, materialize_with_count
from kindred.settings import NUM_HASHES, Banding
from kindred.sources.database import DatabaseIndex
from kindred.sources.stored_index import INDEX_SORT_COLUMNS, Index, StoredIndex
from kindred.sources.versioned import MicroBatch, VersionedTable

log = logging.getLogger(__name__)

SIGNATURE_SCHEMA = "pid bigint, signature array<int>"


def _entries(playlists: DataFrame, banding: Banding) -> tuple[DataFrame, int]:
    """Return the index entries and playlist count, materializing signatures so the corpus is scanned only once."""
    signatures_df, playlist_count = materialize_with_count(
        compute_playlist_signatures(playlists, banding.num_hashes)
    )
    return build_index_entries(signatures_df, banding), playlist_count


def build_index(playlists: DataFrame, index: Index, fresh: bool = False) -> int:
    """Append non-empty playlists to the index, or overwrite it if `fresh`; return the number of playlists read."""
    entries, playlist_count = _entries(playlists, index.banding)
    (index.replace if fresh else index.append)(entries)
    log.info("indexed %d playlists", playlist_count)
    return playlist_count


def build_index_from_signatures(
    corpus: DistinctSets, index: Index, fresh: bool = False
) -> None:
    """Like `build_index`, but for an already loaded corpus with precomputed signatures."""
    (index.replace if fresh else index.append)(
        build_index_entries(corpus.lists, index.banding)
    )


def resume_build(playlists: DataFrame, index: StoredIndex) -> DataFrame:
    """Append and return the entries whose (`pid`, `band_id`) key is not yet in the index."""
    existing_keys = index.read().select("pid", "band_id").distinct()
    missing = _entries(playlists, index.banding)[0].join(
        existing_keys, ["pid", "band_id"], "left_anti"
    )
    missing, count = materialize_with_count(missing.select(*INDEX_SORT_COLUMNS))
    if count:
        index.append(missing)
    log.info("appended %d missing entries to %s", count, index.table.path)
    return missing


def replace_index_entries(
    latest_updates: DataFrame, index: StoredIndex, batch: MicroBatch | None = None
) -> None:
    """Reindex each `pid` from its `tracks`, or remove its entries if it is marked `deleted`."""
    index.upsert(
        _entries(latest_updates.filter("NOT deleted"), index.banding)[0],
        latest_updates,
        batch,
    )


def upsert_index(updates: DataFrame, index: StoredIndex) -> None:
    """Apply a change feed to the index. Apart from occasional compaction, the cost depends only on the feed size."""
    replace_index_entries(
        materialize(get_latest_updates(updates).select("pid", "deleted", "tracks")),
        index,
    )
    index.table.compact_if_fragmented()


def compact_index(index: StoredIndex) -> int:
    """Rewrite the index as a single sorted, deduplicated run; return the number of rows removed."""
    original_entries = index.read()
    index.replace(original_entries.distinct())
    removed_count = original_entries.count() - index.read().count()
    log.info("removed %d repeated entries from %s", removed_count, index.table.path)
    return removed_count


def save_signatures(
    playlists: DataFrame, path: str, num_hashes: int = NUM_HASHES
) -> VersionedTable:
    """Store the signatures of a corpus so that any banding can be derived from them later."""
    table = VersionedTable(playlists.sparkSession, path, SIGNATURE_SCHEMA)
    table.replace(signatures(playlists, num_hashes), num_hashes=num_hashes)
    return table


def rebuild_with_banding(stored_signatures: VersionedTable, index: StoredIndex) -> None:
    """Rebuild an index using only stored signatures. Its banding must cover the full signature exactly."""
    num_hashes = stored_signatures.properties["num_hashes"]
    if index.banding.first_seed or index.banding.num_hashes != num_hashes:
        raise ValueError(
            f"bands times rows must be {num_hashes}, the signatures' length: {index.banding}"
        )
    index.replace(build_index_entries(stored_signatures.read(), index.banding))


def load_database(
    entries: DataFrame, database: DatabaseIndex, max_attempts: int = 3
) -> DataFrame:
    """Overwrite a database table with the index entries and return the `band_summary` of the loaded rows.

    The load is reconciled against its source and retried on a mismatch, e.g. one caused by a concurrent writer.
    """
    expected_summary = sorted(band_summary(entries).collect())
    for attempt in range(1, max_attempts + 1):
        database.replace(entries)
        actual_summary = materialize(band_summary(database.read()))
        if sorted(actual_summary.collect()) == expected_summary:
            return actual_summary
        log.warning("load %d of %s differs from the index", attempt, database.table)
    raise RuntimeError(
        f"{database.table} differs from the index after {max_attempts} loads"
    )

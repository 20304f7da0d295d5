"""Match incoming playlists and search requests against an indexed corpus.

Each micro-batch reads only the buckets it needs from a stored index and its candidates from a `corpus_table`,
so cost scales with batch size rather than table size. Both tables are read as of the time the batch runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kindred.operators.distinct_sets import (
    DistinctSets,
    filter_by_threshold,
    eligible,
    expand_to_playlists,
)
from kindred.operators.lsh_join import build_index_entries
from kindred.operators.search import (
    summarize_hits,
    lookup,
    find_pairs_via_index,
    score_index_candidates,
)
from kindred.plans.pruning import Table
from kindred.plans.scratch import materialize
from kindred.settings import MIN_ENTRIES, THRESHOLD
from kindred.sources.stored_index import Index, StoredIndex
from kindred.sources.versioned import MicroBatch, VersionedTable
from kindred.streaming.runner import StreamConfig, for_each_batch


def open_alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the alert table: one row per update and similar corpus playlist (`match_pid`)."""
    return VersionedTable(
        spark, path, "update_id bigint, pid bigint, match_pid bigint, jaccard double"
    )


def open_response_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the response table: one row per request with its `status` (ok or unknown), hit count and best match."""
    schema = "request_id bigint, status string, hits bigint, best_pid bigint, best_jaccard double"
    return VersionedTable(spark, path, schema)


def _find_matches(
    query_sets: DistinctSets,
    playlists: Table,
    index: Index,
    threshold: float,
    min_entries: int = 0,
) -> DataFrame:
    return filter_by_threshold(
        score_index_candidates(
            query_sets, index, playlists, index.banding, min_entries
        ),
        threshold,
    )


def emit_alerts(
    updates: DataFrame,
    playlists: Table,
    index: Index,
    alerts: VersionedTable,
    config: StreamConfig,
    threshold: float = THRESHOLD,
) -> StreamingQuery:
    """Append an alert for each incoming playlist version that is similar to another playlist in the corpus.

    Both playlists must pass the size filter. Updates are deduplicated, so redelivery emits no new alerts.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        query_sets = DistinctSets.of(
            batch_df.selectExpr("update_id AS pid", "tracks"), index.banding.num_hashes
        )
        matches = expand_to_playlists(
            _find_matches(query_sets, playlists, index, threshold, MIN_ENTRIES),
            a=query_sets,
        )
        matches = matches.selectExpr(
            "pid_a AS update_id", "pid_b AS match_pid", "jaccard"
        )
        alerts.append(
            batch_df.select("update_id", "pid")
            .join(matches, "update_id")
            .filter("pid != match_pid"),
            batch,
        )
        alerts.compact_if_fragmented(free_earlier=True)

    eligible_updates = eligible(updates.filter("NOT deleted")).select(
        "update_id", "pid", "tracks"
    )
    return for_each_batch(
        eligible_updates.dropDuplicates(["update_id"]), config, process_batch
    )


def discover_pairs(
    playlist_stream: DataFrame,
    corpus: VersionedTable,
    index: StoredIndex,
    pairs: VersionedTable,
    config: StreamConfig,
    threshold: float = THRESHOLD,
) -> StreamingQuery:
    """Add incoming playlists to `corpus` (a `corpus_table`) and the index, and append the new similar pairs.

    Each batch is written before the lookup, so pairs within the same batch are also found.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_sets = DistinctSets.of(batch_df, index.banding.num_hashes)
        corpus.append(new_sets.playlists, batch)
        index.append(build_index_entries(new_sets.lists, index.banding), batch)
        pairs.append(
            find_pairs_via_index(new_sets, index, corpus, threshold, index.banding),
            batch,
        )
        for table in (corpus, index.table, pairs):
            table.compact_if_fragmented(free_earlier=True)

    return for_each_batch(
        eligible(playlist_stream).select("pid", "tracks"), config, process_batch
    )


def serve_search_requests(
    requests: DataFrame,
    playlists: Table,
    index: Index,
    responses: VersionedTable,
    config: StreamConfig,
    threshold: float = THRESHOLD,
) -> StreamingQuery:
    """Append one response per request, searching by its playlist `pid` if set and by its `tracks` otherwise."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        by_pid = lookup(batch_df.filter("pid IS NOT NULL").drop("tracks"), playlists)
        by_tracks = batch_df.filter("pid IS NULL").selectExpr("*", "true AS found")
        columns = [
            "request_id",
            "request_id AS query",
            "pid",
            "if(found, 'ok', 'unknown') AS status",
            "tracks",
        ]
        resolved = materialize(
            by_pid.selectExpr(*columns).union(by_tracks.selectExpr(*columns))
        )
        query_sets = DistinctSets.of(
            resolved.selectExpr("query AS pid", "tracks"), index.banding.num_hashes
        )
        hit_summary = summarize_hits(
            resolved, query_sets, _find_matches(query_sets, playlists, index, threshold)
        )
        responses.append(hit_summary.drop("query", "pid", "tracks"), batch)
        responses.compact_if_fragmented(free_earlier=True)

    return for_each_batch(
        requests.select("request_id", "pid", "tracks"), config, process_batch
    )

"""Incrementally maintain stored tables from change feeds.

Spark's state store holds the running aggregate per key, and each micro-batch commits only the keys it
updated, so cost scales with batch size rather than table size. Signatures are the exception: they are
much larger than the track additions they are computed from, so they are stored only in their table,
which every batch scans for the affected playlists.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    concat,
    expr,
    greatest,
)
from pyspark.sql.streaming import StreamingQuery

from kindred.functions.minhash import compute_segment_signatures, signature
from kindred.jobs.index import replace_index_entries
from kindred.operators.updates import get_latest_updates
from kindred.plans.joins import prefilter_by_keys
from kindred.plans.partitioning import (
    repartition_across_tasks,
    with_column_computed_once,
)
from kindred.settings import MIN_ENTRIES, NUM_HASHES
from kindred.sources.stored_index import StoredIndex
from kindred.sources.versioned import MicroBatch, VersionedTable
from kindred.streaming.runner import StreamConfig, for_each_batch

# Approximate size of one track, measured in signature values.
_VALUES_PER_TRACK = 8

# Conditions that the quality monitor counts over each day's deduplicated updates.
QUALITY_CHECKS = {
    "updates": "true",
    "late": "received_at > modified_at + INTERVAL 1 HOUR",
    "deletions": "deleted",
    "empty_lists": "NOT deleted AND coalesce(array_size(tracks), 0) = 0",
    "short_lists": f"NOT deleted AND array_size(tracks) BETWEEN 1 AND {MIN_ENTRIES - 1}",
    "lists_with_nulls": "NOT deleted AND exists(tracks, track -> track IS NULL)",
}


def open_version_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of each pid's latest update; deletions are kept as soft-deleted rows with null tracks."""
    schema = "pid bigint, update_id bigint, deleted boolean, modified_at timestamp, tracks array<string>"
    return VersionedTable(spark, path, schema, key=["pid"])


def open_signature_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of each pid's current MinHash signature and the time of its latest track addition."""
    return VersionedTable(
        spark,
        path,
        "pid bigint, signature array<int>, last_added_at timestamp",
        key=["pid"],
    )


def open_quality_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of `deliveries` and `QUALITY_CHECKS` counts per UTC modification date."""
    count_fields = ", ".join(
        f"{name} bigint" for name in ("deliveries", *QUALITY_CHECKS)
    )
    return VersionedTable(spark, path, f"day date, {count_fields}", key=["day"])


def _upsert_changes(
    aggregates: DataFrame, table: VersionedTable, config: StreamConfig
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.upsert(batch_df, batch=batch)
        table.compact_if_fragmented(free_earlier=True)

    return for_each_batch(aggregates, config, process_batch, mode="update")


def _get_latest_versions(updates: DataFrame) -> DataFrame:
    versions = updates.selectExpr(
        "pid",
        "update_id",
        "deleted",
        "modified_at",
        "if(deleted, null, tracks) AS tracks",
    )
    return get_latest_updates(versions)


def maintain_versions(
    updates: DataFrame, table: VersionedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain a table from `open_version_table`. Out-of-order updates never overwrite newer ones."""
    return _upsert_changes(_get_latest_versions(updates), table, config)


def maintain_index(
    updates: DataFrame, index: StoredIndex, config: StreamConfig
) -> StreamingQuery:
    """Keep an index in sync with the latest version of each playlist."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        replace_index_entries(batch_df, index, batch)
        index.table.compact_if_fragmented(free_earlier=True)

    return for_each_batch(
        _get_latest_versions(updates), config, process_batch, mode="update"
    )


def _preaggregate_additions(additions: DataFrame, num_hashes: int) -> DataFrame:
    """Aggregate additions by pid within each Arrow batch into `tracks` or, if smaller, a `partial` signature.

    This avoids both collecting a whole playlist in one task and shuffling a full signature for a single track.
    """
    max_tracks = num_hashes // _VALUES_PER_TRACK

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by("pid", use_threads=False)
            per_pid = (
                grouped.aggregate([("track_uri", "list"), ("added_at", "max")])
                .combine_chunks()
                .to_batches()[0]
            )
            tracks = per_pid["track_uri_list"]
            lengths = np.asarray(tracks.value_lengths())
            is_long = lengths > max_tracks
            yield pa.record_batch(
                {
                    "pid": per_pid["pid"],
                    "tracks": tracks.take(
                        pa.array(np.arange(len(per_pid)), mask=is_long)
                    ),
                    "partial": compute_segment_signatures(
                        tracks.filter(is_long).flatten(), lengths * is_long, num_hashes
                    ),
                    "added_at": per_pid["added_at_max"],
                }
            )

    return additions.mapInArrow(
        aggregate_batches,
        "pid bigint, tracks array<string>, partial array<int>, added_at timestamp",
    )


def _merge_signatures(signatures: Column, num_hashes: int) -> Column:
    """Merge a non-empty array of MinHash signatures into the signature of the union of their sets."""

    @arrow_udf("array<int>")
    def elementwise_min(groups: pa.Array) -> pa.Array:
        values = groups.flatten().flatten().to_numpy()
        counts = groups.value_lengths().to_numpy()
        minima = np.minimum.reduceat(
            values.reshape(counts.sum(), num_hashes), np.cumsum(counts) - counts
        )
        return pa.FixedSizeListArray.from_arrays(minima.ravel(), num_hashes).cast(
            pa.list_(pa.int32())
        )

    return elementwise_min(signatures)


def _compute_signature_updates(
    additions: DataFrame, stored_signatures: DataFrame, num_hashes: int
) -> DataFrame:
    """Return the signature table rows to insert or update for the given track additions."""
    affected_signatures = prefilter_by_keys(
        stored_signatures, additions.select("pid"), additions.count()
    )
    rows = _preaggregate_additions(additions, num_hashes).unionByName(
        affected_signatures, allowMissingColumns=True
    )
    aggregated = (
        repartition_across_tasks(rows, "pid")
        .groupBy("pid")
        .agg(
            expr("flatten(collect_list(tracks)) AS tracks"),
            expr("collect_list(partial) AS partials"),
            expr("max(added_at) AS added_at"),
            expr("get(collect_list(signature), 0) AS old_signature"),
            expr("max(last_added_at) AS old_time"),
        )
    )
    signatures = array_compact(
        concat("partials", array("old_signature", signature("tracks", num_hashes)))
    )
    merged = aggregated.withColumn("last_added_at", greatest("added_at", "old_time"))
    return (
        with_column_computed_once(
            merged, "signature", _merge_signatures(signatures, num_hashes)
        )
        .filter(
            "signature IS DISTINCT FROM old_signature OR last_added_at IS DISTINCT FROM old_time"
        )
        .select("pid", "signature", "last_added_at")
    )


def maintain_signatures(
    track_adds: DataFrame,
    table: VersionedTable,
    config: StreamConfig,
    num_hashes: int = NUM_HASHES,
) -> StreamingQuery:
    """Maintain a table from `open_signature_table` as tracks are added. Its signatures are the only state."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.upsert(
            _compute_signature_updates(batch_df, table.read(), num_hashes), batch=batch
        )
        table.compact_if_fragmented(free_earlier=True)

    valid_additions = track_adds.filter("track_uri IS NOT NULL").select(
        "pid", "track_uri", "added_at"
    )
    return for_each_batch(valid_additions, config, process_batch)


def monitor_quality(
    updates: DataFrame, table: VersionedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain a table from `open_quality_table`, deduplicating updates for all counts except `deliveries`."""
    day = "date_from_unix_date(int(floor(unix_seconds(modified_at) / 86400))) AS day"
    check_results = updates.selectExpr(
        "update_id", day, *(f"{sql} AS {name}" for name, sql in QUALITY_CHECKS.items())
    )
    deliveries = updates.selectExpr(day, "true AS deliveries")
    rows = check_results.dropDuplicates(["update_id"]).unionByName(
        deliveries, allowMissingColumns=True
    )
    counts = (
        expr(f"count_if({name}) AS {name}") for name in ("deliveries", *QUALITY_CHECKS)
    )
    return _upsert_changes(rows.groupBy("day").agg(*counts), table, config)

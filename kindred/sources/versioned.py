"""A versioned Parquet table with atomic commits.

Each commit writes a segment to new directories under `data/`, then publishes a small numbered manifest
under `versions/` that lists the table's current segments. A job that fails midway therefore leaves
the previous version intact, and readers never see a partial write. Files are immutable, and only
`free_superseded` deletes them. A table supports one writer at a time.

Compaction is size-tiered: only adjacent segments of similar size are merged. Each merge at least doubles
the size of a row's segment, so write amplification is logarithmic, and small commits do not trigger a
rewrite of a large base segment.
"""

import json
import math
import uuid
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType

from kindred.plans.joins import can_broadcast_positions, drop_by_position
from kindred.plans.pruning import prune_by_keys
from kindred.plans.scratch import materialize_with_count, observe_metrics
from kindred.sources import files
from kindred.sources.shards import (
    ShardLayout,
    ShardedFolder,
    lookup_rows_on_driver,
    look_up,
    write_shards,
)

# Maximum number of adjacent, similarly sized segments that `compact_if_fragmented` leaves unmerged.
MOST_SEGMENTS = 7

# A segment's directories: the rows it adds, and its tombstones (keys it deletes from earlier segments).
_PARTS = ("rows", "retires")

_PLACE = "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS row) AS _place"


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch. A table commits each at most once, so replays are idempotent."""

    stream: str
    number: int


def find_mergeable_run(sizes: Sequence[int]) -> slice | None:
    """Find the longest run of more than `MOST_SEGMENTS` sizes in which none exceeds the sum of the others."""
    for length in range(len(sizes), MOST_SEGMENTS, -1):
        for start in range(len(sizes) - length + 1):
            if 2 * max(run := sizes[start : start + length]) <= sum(run):
                return slice(start, start + length)
    return None


class VersionedTable:
    """A table stored at `path` with the DDL `schema`; `upsert` replaces rows by the `key` columns.

    With a `layout`, the data is sharded for `lookup`. Each write then counts its input first, so
    DataFrames that are expensive to compute should be materialized beforehand.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        layout: ShardLayout | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.layout = layout
        self._own_folders: set[str] = set()

    @cached_property
    def rows_read(self) -> Accumulator:
        """Number of rows decoded by tasks for this instance's larger lookups, including non-matching rows."""
        return self.spark.sparkContext.accumulator(0)

    @cached_property
    def _schemas(self) -> dict[str, StructType]:
        row_schema = StructType.fromDDL(self.schema)
        return {
            "rows": row_schema,
            "retires": StructType([row_schema[name] for name in self.key]),
        }

    def _layout_of(self, part: str) -> ShardLayout:
        return self.layout if part == "rows" else ShardLayout(tuple(self.key))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    @property
    def version(self) -> int:
        """Number of commits so far, found by exponential search; 0 if the table does not exist."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._version_file(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        return latest

    def _current(self) -> dict:
        if version := self.version:
            return json.loads(files.read_text(self.spark, self._version_file(version)))
        return {"version": 0, "segments": [], "batches": {}, "properties": {}}

    def _publish(self, manifest: dict) -> None:
        manifest["version"] += 1
        files.publish_text(
            self.spark, self._version_file(manifest["version"]), json.dumps(manifest)
        )

    @property
    def properties(self) -> dict:
        """Table properties set by writers."""
        return self._current()["properties"]

    @property
    def segment_sizes(self) -> list[int]:
        """Size of each segment, oldest first: the larger of its row count and its tombstone count."""
        segments = self._current()["segments"]
        return [
            seg["size"] if "size" in seg else self._scan("rows", seg["rows"]).count()
            for seg in segments
        ]

    def _scan(self, part: str, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(self._schemas[part]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    @property
    def _is_outdated(self) -> Column:
        key_conditions = (f"old.{name} = later.{name}" for name in self.key)
        return expr(" AND ".join([*key_conditions, "old.source < later.source"]))

    def _without_retired(self, rows: DataFrame, retires: DataFrame) -> DataFrame:
        """Drop rows with a tombstone in a later segment. In both inputs, `source` is the segment index."""
        return (
            rows.alias("old")
            .join(retires.alias("later"), self._is_outdated, "left_anti")
            .drop("source")
        )

    def _without_retired_in_place(
        self, rows: DataFrame, retires: DataFrame
    ) -> DataFrame:
        """Like `_without_retired`, but shuffle only the keys and broadcast a bitmap of the deleted rows."""
        deleted_rows = rows.alias("old").join(
            retires.alias("later"), self._is_outdated, "left_semi"
        )
        return drop_by_position(rows, deleted_rows, "_place").drop("source")

    def _content(self, segments: list[dict]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if not any("retires" in segment for segment in segments):
            return self._scan("rows", *(segment["rows"] for segment in segments))

        def scan_with_segment_index(part: str) -> DataFrame:
            folders = {
                i: segment[part]
                for i, segment in enumerate(segments)
                if part in segment
            }
            scans = (
                self._scan(part, path).selectExpr("*", f"{i} AS source", _PLACE)
                for i, path in folders.items()
            )
            return reduce(DataFrame.union, scans)

        has_arrays = any(
            isinstance(field.dataType, ArrayType) for field in self._schemas["rows"]
        )
        use_bitmap = has_arrays and can_broadcast_positions(
            sum(segment.get("size", math.inf) for segment in segments)
        )
        apply_tombstones = (
            self._without_retired_in_place if use_bitmap else self._without_retired
        )
        return apply_tombstones(*map(scan_with_segment_index, _PARTS)).drop("_place")

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later commits; empty if the table does not exist."""
        return self._content(self._current()["segments"])

    def _sharded(self, segments: list[dict], part: str) -> dict[int, ShardedFolder]:
        with_part = (
            (i, segment) for i, segment in enumerate(segments) if part in segment
        )
        return {
            i: ShardedFolder(f"{self.path}/{seg[part]}", *seg["shards"][part])
            for i, seg in with_part
        }

    def lookup(self, lookup_keys: DataFrame, max_keys: int) -> DataFrame:
        """Return the current rows whose layout key is in `lookup_keys`, which has at most `max_keys` rows.

        The cost scales with the number of keys and segments, not with the table size. Falls back to a
        scan only if some segments were written without the layout.
        """
        segments = self._current()["segments"]
        key = list(self.layout.key)
        if not all("shards" in segment for segment in segments):
            return prune_by_keys(
                self._content(segments), lookup_keys.select(key), max_keys
            ).join(lookup_keys, key, "left_semi")

        def lookup_part(part: str, keys: DataFrame, count: int) -> DataFrame:
            folders = self._sharded(segments, part)
            return look_up(
                folders,
                self._layout_of(part),
                self._schemas[part],
                keys,
                count,
                self.rows_read,
            )

        matches = lookup_part("rows", lookup_keys, max_keys)
        if not any("retires" in segment for segment in segments):
            return matches.drop("source")
        matches, count = materialize_with_count(matches)
        return self._without_retired(matches, lookup_part("retires", matches, count))

    def take(self, lookup_keys: DataFrame, limit: int) -> list[dict]:
        """Collect at most `limit` of the rows that `lookup` returns for a small set of keys."""
        segments = self._current()["segments"]
        if any("retires" in segment or "shards" not in segment for segment in segments):
            return [
                row.asDict()
                for row in self.lookup(lookup_keys, lookup_keys.count()).take(limit)
            ]
        return lookup_rows_on_driver(
            self._sharded(segments, "rows"),
            self.layout,
            self._schemas["rows"],
            lookup_keys,
            limit,
        )

    def _write_part(self, segment: dict, part: str, rows: DataFrame) -> None:
        folder = segment[part] = f"data/{uuid.uuid4().hex}"
        if self.layout:
            count = rows.count()
            typed_rows = rows.to(self._schemas[part])
            written = write_shards(
                typed_rows, count, self._layout_of(part), f"{self.path}/{folder}"
            )
            segment.setdefault("shards", {})[part] = [written.shards, written.pieces]
        else:
            observed_rows, observation = observe_metrics(rows, rows="count(*)")
            observed_rows.write.parquet(f"{self.path}/{folder}")
            count = observation.get["rows"]
        segment["size"] = max(segment["size"], count)
        self._own_folders.add(folder)

    def _write_segment(self, rows: DataFrame, retires: DataFrame | None) -> dict:
        segment = {"size": 0}
        self._write_part(segment, "rows", rows)
        if retires is rows and not self.layout:
            segment["retires"] = segment["rows"]
        elif retires is not None:
            self._write_part(segment, "retires", retires.select(self.key))
        return segment

    def _change(
        self,
        rows: DataFrame,
        keep_existing: bool,
        properties: dict,
        retires: DataFrame | None,
        batch: MicroBatch | None,
    ) -> None:
        manifest = self._current()
        if batch and manifest["batches"].get(batch.stream, -1) >= batch.number:
            return
        prior_segments = manifest["segments"] if keep_existing else []
        manifest["segments"] = [
            *prior_segments,
            self._write_segment(rows, retires if prior_segments else None),
        ]
        manifest["batches"].update([batch] if batch else [])
        manifest["properties"].update(properties)
        self._publish(manifest)

    def replace(self, rows: DataFrame, **properties) -> None:
        """Overwrite the table with `rows`."""
        self._change(rows, False, properties, None, None)

    def append(
        self, rows: DataFrame, batch: MicroBatch | None = None, **properties
    ) -> None:
        """Append rows, creating the table if it does not exist."""
        self._change(rows, True, properties, None, batch)

    def upsert(
        self,
        rows: DataFrame,
        retires: DataFrame | None = None,
        batch: MicroBatch | None = None,
        **properties,
    ) -> None:
        """Delete all rows whose key is in `retires` (default: `rows`), then insert `rows`.

        This is merge-on-read: only the delta is written, and readers filter out the deleted rows.
        """
        self._change(
            rows, True, properties, rows if retires is None else retires, batch
        )

    def _merge(self, run: slice) -> None:
        """Merge adjacent segments into one, keeping their tombstones so they still apply to earlier segments."""
        manifest = self._current()
        segments = manifest["segments"][run]
        tombstone_folders = [
            segment["retires"] for segment in segments if "retires" in segment
        ]
        tombstones = (
            self._scan("retires", *tombstone_folders).distinct()
            if tombstone_folders and run.start
            else None
        )
        manifest["segments"][run] = [
            self._write_segment(self._content(segments), tombstones)
        ]
        self._publish(manifest)

    def compact_if_fragmented(self, free_earlier: bool = False) -> None:
        """Compact every run of more than `MOST_SEGMENTS` adjacent segments of similar size.

        With `free_earlier`, directories superseded by the previous compaction are deleted first. A streaming
        sink then never holds more than two copies, and readers have a full compaction cycle to finish.
        """
        if free_earlier and find_mergeable_run(self.segment_sizes):
            self.free_superseded()
        while run := find_mergeable_run(self.segment_sizes):
            self._merge(run)

    def free_superseded(self) -> int:
        """Vacuum unreferenced directories written by this instance and return how many were deleted.

        This invalidates snapshots of earlier versions. Directories from other writers or runs are never deleted.
        """
        referenced = {
            segment.get(part)
            for segment in self._current()["segments"]
            for part in _PARTS
        }
        superseded = self._own_folders - referenced
        for folder in superseded:
            files.remove_temp_folder(self.spark, f"{self.path}/{folder}")
        self._own_folders -= superseded
        return len(superseded)

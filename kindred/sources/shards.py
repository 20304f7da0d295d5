"""Sharded Parquet storage whose lookup cost scales with the number of keys requested.

Rows are partitioned by key hash prefix into shards of roughly equal size, and each shard is sorted and
written in small row groups. A lookup opens only the shards for its keys and prunes row groups using
min/max statistics. Lookup keys are routed to the shards, so stored rows are never shuffled.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    desc,
    expr,
    format_string,
    lit,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kindred.plans import pruning
from kindred.plans.joins import fits_broadcast
from kindred.plans.partitioning import parallelism
from kindred.settings import COMPRESSION
from kindred.sources import files

# Target number of keys that a task looks up in one pass over a shard.
TASK_KEYS = 100_000

# A shard exceeding this multiple of the target row count is considered hot and is split into pieces.
_SKEW_FACTOR = 4

# Minimum shard size as a fraction of the target row count. Small tables use smaller shards to keep all tasks busy.
_MIN_SHARE = 1 / 32

_PARTITION_PATH_FORMAT = "%s/shard=%d/piece=%d"


@dataclass(frozen=True)
class ShardLayout:
    """Storage layout for looking up rows by their `key` columns.

    A shard holds about `shard_rows` rows, and a lookup reads about `group_rows` rows per key. `position` is a
    SQL expression that maps keys uniformly to [0, 1); it defaults to a hash. Rows with the same key are sorted
    by the `then_by` columns, which also distribute a hot key across pieces.
    """

    key: tuple[str, ...]
    shard_rows: int = 500_000
    group_rows: int = 256
    position: str | None = None
    then_by: tuple[str, ...] = ()

    def positioned(self, df: DataFrame) -> DataFrame:
        """Add a `position` column that maps each row's key to [0, 1)."""
        hash_expr = (
            f"shiftrightunsigned(xxhash64({', '.join(self.key)}), 32) / {1 << 32}D"
        )
        return df.selectExpr("*", f"{self.position or hash_expr} AS position")


class ShardedFolder(NamedTuple):
    """A folder partitioned into `shards` shards. `pieces` holds a (shard, piece count) pair for each hot shard."""

    path: str
    shards: int
    pieces: Sequence[Sequence[int]]

    def dealt(self, positioned_df: DataFrame) -> DataFrame:
        """Replace each row's `position` with its `shard` and that shard's number of `pieces`."""
        hot_shards_sql = ", ".join(
            f"{shard}, {num_pieces}" for shard, num_pieces in self.pieces
        )
        pieces_expr = (
            f"coalesce(try_element_at(map({hot_shards_sql}), shard), 1)"
            if hot_shards_sql
            else "1"
        )
        sharded_df = positioned_df.selectExpr(
            "* EXCEPT (position)", f"int(position * {self.shards}) AS shard"
        )
        return sharded_df.selectExpr("*", f"{pieces_expr} AS pieces")

    def parts_at(self, positions: Sequence[float]) -> list[str]:
        """Return the partition paths that may contain keys at the given positions."""
        shard_ids = sorted({int(position * self.shards) for position in positions})
        piece_counts = dict(self.pieces)
        return [
            _PARTITION_PATH_FORMAT % (self.path, shard, piece)
            for shard in shard_ids
            for piece in range(piece_counts.get(shard, 1))
        ]


ShardedFolders = Mapping[int, ShardedFolder]


def _find_hot_shards(
    sharded_df: DataFrame, layout: ShardLayout
) -> list[tuple[int, int]]:
    """Return (shard, piece count) pairs for the largest hot shards.

    The limit allows at least one per task, so no omitted hot shard exceeds the average rows per task.
    """
    hot_shards_df = (
        sharded_df.groupBy("shard")
        .count()
        .where(f"count > {_SKEW_FACTOR * layout.shard_rows}")
    )
    largest_shards = hot_shards_df.orderBy(desc("count"), "shard").take(
        max(256, parallelism(sharded_df.sparkSession))
    )
    return [
        (shard, math.ceil(count / layout.shard_rows)) for shard, count in largest_shards
    ]


def write_shards(
    rows: DataFrame, count: int, layout: ShardLayout, path: str
) -> ShardedFolder:
    """Write `count` rows to a new sharded folder. Data that fits in one shard may still be split for parallelism."""
    target_shards = math.ceil(count / layout.shard_rows)
    num_tasks = parallelism(rows.sparkSession)
    num_shards = max(
        1, target_shards, min(num_tasks, int(count / (_MIN_SHARE * layout.shard_rows)))
    )
    positioned_df = layout.positioned(rows)
    folder = ShardedFolder(path, num_shards, [])
    if target_shards > _SKEW_FACTOR:
        folder = folder._replace(
            pieces=_find_hot_shards(folder.dealt(positioned_df), layout)
        )
    sort_columns = [*layout.key, *layout.then_by]
    sharded_df = folder.dealt(positioned_df).selectExpr(
        "* EXCEPT (pieces)", f"pmod(hash({', '.join(sort_columns)}), pieces) AS piece"
    )
    # Spread the pieces of a hot shard across the tasks of subsequent shards.
    repartitioned_df = sharded_df.repartitionById(
        min(num_shards, num_tasks), expr("shard + piece")
    )
    sorted_df = repartitioned_df.sortWithinPartitions("shard", "piece", *sort_columns)
    writer = sorted_df.write.option("parquet.block.row.count.limit", layout.group_rows)
    writer.partitionBy("shard", "piece").parquet(path, compression=COMPRESSION)
    return folder


def _prune_row_groups(
    file: pq.ParquetFile, key_columns: Sequence[str], sorted_keys: list[tuple]
) -> list[int]:
    """Return the indices of row groups that may contain any of `sorted_keys`, based on min/max statistics."""
    metadata = file.metadata
    column_indices = [file.schema.names.index(name) for name in key_columns]
    group_indices = []
    for group_index in range(metadata.num_row_groups):
        row_group = metadata.row_group(group_index)
        column_stats = [
            row_group.column(column_index).statistics for column_index in column_indices
        ]
        if all(stats is not None and stats.has_min_max for stats in column_stats):
            min_key, max_key = zip(*((stats.min, stats.max) for stats in column_stats))
            if bisect_left(sorted_keys, min_key) == bisect_right(sorted_keys, max_key):
                continue
        group_indices.append(group_index)
    return group_indices


def _read_matching_rows(
    uri: str, keys: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield (matching rows, decoded row count) for each batch read from a partition, which need not exist."""

    def concat_key_columns(batch: pa.RecordBatch) -> pa.Array:
        return pc.binary_join_element_wise(
            *(batch[name].cast(pa.string()) for name in keys.schema.names), "\0"
        )

    fs, folder = files.get_arrow_file_system(uri)
    sorted_keys = sorted(zip(*keys.to_pydict().values()))
    key_strings = concat_key_columns(keys)
    for info in fs.get_file_info(FileSelector(folder, allow_not_found=True)):
        if info.extension != "parquet":
            continue
        with pq.ParquetFile(info.path, filesystem=fs) as file:
            for batch in file.iter_batches(
                4096,
                _prune_row_groups(file, keys.schema.names, sorted_keys),
                use_threads=False,
            ):
                yield batch.filter(
                    pc.is_in(concat_key_columns(batch), key_strings)
                ), len(batch)


def _fetch_in_tasks(
    folders: ShardedFolders,
    schema: StructType,
    keys_df: DataFrame,
    max_keys: int,
    rows_read: Accumulator,
) -> DataFrame:
    """Fetch rows by routing each key to the tasks that read its shard. Shards with many lookup keys use several tasks."""
    key_columns = keys_df.drop("position").columns
    arrow_schema = to_arrow_schema(schema)

    def route_keys(source: int, folder: ShardedFolder) -> DataFrame:
        pieces_df = folder.dealt(keys_df).selectExpr(
            "*", "explode(sequence(0, pieces - 1)) AS piece"
        )
        uri = format_string(
            _PARTITION_PATH_FORMAT,
            lit(files.as_uri(keys_df.sparkSession, folder.path)),
            "shard",
            "piece",
        )
        salt = pmod(
            F.hash(*key_columns), math.ceil(max_keys / (folder.shards * TASK_KEYS))
        )
        task_id = expr("shard + piece") + salt * folder.shards + source
        return pieces_df.select(
            *key_columns,
            lit(source).alias("source"),
            uri.alias("uri"),
            task_id.alias("task"),
        )

    def fetch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, uri, keys in zip(*batch.columns):
                for rows, decoded_count in _read_matching_rows(
                    uri.as_py(), pa.RecordBatch.from_struct_array(keys.values)
                ):
                    rows_read.add(decoded_count)
                    yield rows.cast(arrow_schema).append_column(
                        "source", pa.repeat(source, len(rows))
                    )

    requests = reduce(DataFrame.union, (route_keys(*item) for item in folders.items()))
    requests = requests.groupBy("source", "uri", "task").agg(
        collect_set(struct(*key_columns)).alias("keys")
    )
    if fits_broadcast(max_keys):
        # Adaptive query execution would coalesce such a small key set into too few partitions.
        requests = requests.repartitionById(parallelism(keys_df.sparkSession), "task")
    return requests.drop("task").mapInArrow(
        fetch_rows, StructType(schema.fields[:]).add("source", "integer")
    )


def _scan_with_filter(
    folders: ShardedFolders, schema: StructType, keys_df: DataFrame
) -> list[DataFrame]:
    """Scan only the partitions for a small set of keys, pushing the keys down as a row group filter."""
    spark = keys_df.sparkSession
    key_rows = sorted(set(keys_df.collect()))
    key_filter = pruning.key_filter_sql(keys_df.columns[:-1], key_rows)
    scans = []
    for source, folder in folders.items():
        if paths := [
            path
            for path in folder.parts_at([row.position for row in key_rows])
            if files.exists(spark, path)
        ]:
            scan = spark.read.schema(schema).parquet(*paths)
            scans.append(scan.where(key_filter).selectExpr("*", f"{source} AS source"))
    return scans


def _with_key_positions(
    layout: ShardLayout, schema: StructType, keys_df: DataFrame
) -> DataFrame:
    """Add `position` after casting keys to the table's types, since equal numbers of different widths hash differently."""
    cast_exprs = (
        f"try_cast({name} AS {schema[name].dataType.simpleString()}) AS {name}"
        for name in layout.key
    )
    return layout.positioned(keys_df.selectExpr(*cast_exprs))


def lookup_rows_on_driver(
    folders: ShardedFolders,
    layout: ShardLayout,
    schema: StructType,
    keys_df: DataFrame,
    limit: int,
) -> list[dict]:
    """Return up to `limit` rows for a small set of keys. Reading their row groups on the driver is faster than a Spark job."""
    key_rows = _with_key_positions(layout, schema, keys_df).collect()
    keys = pa.record_batch(
        {name: [row[name] for row in key_rows] for name in layout.key}
    )
    qualified_folders = (
        folder._replace(path=files.as_uri(keys_df.sparkSession, folder.path))
        for folder in folders.values()
    )
    partition_uris = (
        uri
        for folder in qualified_folders
        for uri in folder.parts_at([row.position for row in key_rows])
    )
    matched_batches = (
        batch for uri in partition_uris for batch, _ in _read_matching_rows(uri, keys)
    )
    return list(
        islice((row for batch in matched_batches for row in batch.to_pylist()), limit)
    )


def look_up(
    folders: ShardedFolders,
    layout: ShardLayout,
    schema: StructType,
    keys_df: DataFrame,
    max_keys: int,
    rows_read: Accumulator,
) -> DataFrame:
    """Return the rows matching `keys_df` (at most `max_keys` keys), with each row's folder ID as `source`.

    Null keys never match, and duplicate keys count once. Tasks add their decoded row counts to `rows_read`.
    """
    keys_df = _with_key_positions(layout, schema, keys_df).dropna()
    if folders and max_keys > pruning.FILTER_KEYS:
        return _fetch_in_tasks(folders, schema, keys_df, max_keys, rows_read)
    if folders and (scans := _scan_with_filter(folders, schema, keys_df)):
        return reduce(DataFrame.union, scans)
    return (
        keys_df.sparkSession.createDataFrame([], schema)
        .limit(0)
        .withColumn("source", lit(0))
    )

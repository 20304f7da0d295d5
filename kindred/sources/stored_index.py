"""LSH bucket index interface and its file-backed implementation."""

from dataclasses import asdict
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from kindred.plans.pruning import KeyedTable
from kindred.settings import DEFAULT_BANDING, Banding
from kindred.sources.shards import ShardLayout
from kindred.sources.versioned import MicroBatch, VersionedTable

INDEX_SCHEMA = "band_id int, bucket_hash string, pid bigint"
BUCKET_COLUMNS = ("band_id", "bucket_hash")
INDEX_SORT_COLUMNS = (*BUCKET_COLUMNS, "pid")


class Index(KeyedTable, Protocol):
    """Interface for building, searching and evaluating an index backed by files or a database.

    The index is keyed by bucket and preserves duplicate entries.
    """

    banding: Banding

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the index with `entries`."""

    def append(self, entries: DataFrame) -> None:
        """Append entries without modifying existing ones."""


class StoredIndex:
    """A file-backed index, partitioned and sorted by band and hash prefix so lookups read only the requested buckets.

    The banding is stored with the entries and is used by default when the index is opened.
    Adding entries with a different banding raises an error, since they would never match.
    """

    def __init__(self, spark: SparkSession, path: str, banding: Banding | None = None):
        self.spark = spark
        self.table = VersionedTable(spark, path, INDEX_SCHEMA, key=["pid"])
        self.banding = banding or self._recorded_banding() or DEFAULT_BANDING
        hash_prefix_expr = (
            f"double(conv(rpad(bucket_hash, 8, '0'), 16, 10)) / {1 << 32}D"
        )
        position_expr = f"coalesce((pmod(band_id, {self.banding.bands}) + {hash_prefix_expr}) / {self.banding.bands}, 0)"
        self.table.layout = ShardLayout(
            BUCKET_COLUMNS, position=position_expr, then_by=("pid",)
        )

    def _recorded_banding(self) -> Banding | None:
        stored_banding = self.table.properties.get("banding")
        return Banding(**stored_banding) if stored_banding else None

    def _require_same_banding(self) -> None:
        if (stored_banding := self._recorded_banding()) not in (None, self.banding):
            raise ValueError(
                f"the index at {self.table.path} uses {stored_banding}, not {self.banding}"
            )

    def read(self) -> DataFrame:
        """Read all entries, including duplicates."""
        self._require_same_banding()
        return self.table.read()

    def lookup(self, keys_df: DataFrame, max_keys: int) -> DataFrame:
        """Return the entries for the given (`band_id`, `bucket_hash`) keys (at most `max_keys`)."""
        self._require_same_banding()
        return self.table.lookup(keys_df, max_keys)

    def take(self, keys_df: DataFrame, limit: int) -> list[dict]:
        """Collect up to `limit` entries for a small set of bucket keys."""
        self._require_same_banding()
        return self.table.take(keys_df, limit)

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the index with `entries`."""
        self.table.replace(
            entries.select(*INDEX_SORT_COLUMNS), banding=asdict(self.banding)
        )

    def append(self, entries: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append entries without modifying existing ones."""
        self._require_same_banding()
        self.table.append(
            entries.select(*INDEX_SORT_COLUMNS), batch, banding=asdict(self.banding)
        )

    def upsert(
        self, entries: DataFrame, pids: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Atomically delete all entries for the given pids and insert `entries`."""
        self._require_same_banding()
        self.table.upsert(
            entries.select(*INDEX_SORT_COLUMNS),
            pids,
            batch,
            banding=asdict(self.banding),
        )

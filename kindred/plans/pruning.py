"""Prune table reads to the data needed for a set of lookup keys.

Keyed tables perform the lookup themselves. For plain DataFrames, a small key set is pushed down as a
predicate so the scan can skip files and pages. Parquet checks a long `IN` list only against its min and
max values, so the predicate uses a separate equality check per key.
"""

from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from kindred.plans.joins import fits_broadcast, prefilter_by_keys

# Maximum number of keys in a pushdown predicate. Every scanned row is compared against each key.
FILTER_KEYS = 256

Key = Sequence[int | str]


class KeyedTable(Protocol):
    """A table whose storage layout supports lookups by key."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Return all rows."""

    def lookup(self, keys_df: DataFrame, max_keys: int) -> DataFrame:
        """Return the rows whose key is in `keys_df`, which has at most `max_keys` rows."""

    def take(self, keys_df: DataFrame, limit: int) -> list[dict]:
        """Collect up to `limit` of the rows that `lookup` returns for a small key set."""


Table = DataFrame | KeyedTable


def _to_sql_literal(value: int | str) -> str:
    return (
        f"{value}L" if isinstance(value, int) else f"string(X'{value.encode().hex()}')"
    )


def key_filter_sql(columns: Sequence[str], keys: Iterable[Key]) -> str:
    """Build a SQL predicate that is true when `columns` match any of `keys`."""
    terms = (
        " AND ".join(
            f"{name} = {_to_sql_literal(value)}" for name, value in zip(columns, key)
        )
        for key in keys
    )
    return " OR ".join(terms) or "false"


def read_all_rows(table: Table) -> DataFrame:
    """Return the whole table as a DataFrame."""
    return table if isinstance(table, DataFrame) else table.read()


def prune_by_keys(table: Table, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Return a superset of the `table` rows matching `keys_df` (at most `max_keys` keys), without shuffling them.

    A plain DataFrame is left unfiltered if the keys are too many for a predicate but few enough for a broadcast join.
    """
    if not isinstance(table, DataFrame):
        return table.lookup(keys_df, max_keys)
    if max_keys <= FILTER_KEYS:
        return table.filter(
            key_filter_sql(keys_df.columns, sorted(set(keys_df.dropna().collect())))
        )
    return (
        table
        if fits_broadcast(max_keys)
        else prefilter_by_keys(table, keys_df, max_keys)
    )


def _keys_to_df(
    spark: SparkSession, columns: Sequence[str], keys: Sequence[Key]
) -> DataFrame:
    """Convert a small key set to a DataFrame that can be collected without triggering a Spark job."""
    rows = [", ".join(map(_to_sql_literal, key)) for key in keys] or [
        ", ".join(["null"] * len(columns))
    ]
    return spark.sql(
        f"VALUES ({'), ('.join(rows)}) AS wanted({', '.join(columns)}) LIMIT {len(keys)}"
    )


def lookup_rows(table: Table, columns: Sequence[str], keys: Sequence[Key]) -> DataFrame:
    """Return exactly the rows of `table` whose `columns` match one of a small set of `keys`."""
    if isinstance(table, DataFrame):
        return table.filter(key_filter_sql(columns, keys))
    return table.lookup(_keys_to_df(table.spark, columns, keys), len(keys))


def lookup_values(
    table: Table, columns: Sequence[str], keys: Sequence[Key], value: str, limit: int
) -> list:
    """Collect the `value` column from up to `limit` of the rows that `lookup_rows` returns for a small key set."""
    if isinstance(table, DataFrame):
        return [
            row[0]
            for row in lookup_rows(table, columns, keys).select(value).take(limit)
        ]
    return [
        row[value] for row in table.take(_keys_to_df(table.spark, columns, keys), limit)
    ]

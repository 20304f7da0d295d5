"""Shared helpers for loading and preparing query inputs."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.corpus import corpus_table
from kindred.jobs.index import build_index
from kindred.operators.distinct_sets import DistinctSets, eligible
from kindred.plans.scratch import new_scratch_path
from kindred.sources.stored_index import StoredIndex
from kindred.sources.tables import read_table
from kindred.sources.versioned import VersionedTable


def load_eligible_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the playlists that pass the size filter."""
    return eligible(read_table(spark, data_dir, "playlists"))


def load_eligible_sets(
    spark: SparkSession, data_dir: str, num_hashes: int = 0
) -> DistinctSets:
    """Load the distinct track sets of the playlists that pass the size filter."""
    return DistinctSets.of(load_eligible_playlists(spark, data_dir), num_hashes)


def create_corpus_table(playlists: DataFrame) -> VersionedTable:
    """Write the playlists to a new table that is bucketed for lookups."""
    table = corpus_table(
        playlists.sparkSession, new_scratch_path(playlists.sparkSession, "corpus")
    )
    table.replace(playlists)
    return table


def create_index(playlists: DataFrame) -> StoredIndex:
    """Build a new stored index containing only the given playlists."""
    index = StoredIndex(
        playlists.sparkSession, new_scratch_path(playlists.sparkSession, "index")
    )
    build_index(playlists, index)
    return index


def load_existing_index(spark: SparkSession, data_dir: str) -> StoredIndex:
    """Copy the previously built `lsh_buckets` table, unchanged, into a new stored index."""
    index = StoredIndex(spark, new_scratch_path(spark, "index"))
    index.replace(read_table(spark, data_dir, "lsh_buckets"))
    return index

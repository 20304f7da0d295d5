"""Queries for grouping playlists into exact duplicates, near-duplicate clusters and communities."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.corpus import deduplicate
from kindred.operators import clustering
from kindred.operators.communities import taste_communities
from kindred.operators.distinct_sets import DistinctSets
from kindred.plans.scratch import new_scratch_path
from kindred.queries.inputs import load_eligible_sets
from kindred.sources.tables import read_table


def identical_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of playlists with identical track sets."""
    return clustering.identical_groups(
        DistinctSets.of(read_table(spark, data_dir, "playlists"))
    )


def similar_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each eligible playlist to its connected component in the similarity graph."""
    return clustering.connected_clusters(load_eligible_sets(spark, data_dir))


def dedup_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus with near-duplicates removed and map each playlist to its canonical playlist."""
    return deduplicate(
        read_table(spark, data_dir, "playlists"),
        new_scratch_path(spark, "deduplicated"),
    )


def cluster_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure intra-cluster similarity to distinguish cohesive clusters from chains of transitive matches."""
    return clustering.cohesion(load_eligible_sets(spark, data_dir))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar playlists by density, so sparse chains of near-duplicates cannot merge clusters."""
    return clustering.dense_clusters(load_eligible_sets(spark, data_dir))


def playlist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each playlist to a community with similar music taste."""
    return taste_communities(read_table(spark, data_dir, "playlists"))

"""Queries for profiling and updating the playlist corpus."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.corpus import corpus_table, merge_updates
from kindred.operators import profiling
from kindred.operators.catalog import describe_playlists
from kindred.operators.search import lookup
from kindred.plans.scratch import new_scratch_path
from kindred.queries.inputs import load_eligible_playlists
from kindred.sources.tables import read_table


def playlists_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry and distinct track counts for playlists that meet the minimum size for pair search."""
    return profiling.compute_playlist_sizes(load_eligible_playlists(spark, data_dir))


def playlist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the playlist for each request; `found` distinguishes unknown IDs from empty playlists."""
    requests = (
        read_table(spark, data_dir, "search_requests")
        .filter("pid IS NOT NULL")
        .select("request_id", "pid")
    )
    results = lookup(requests, read_table(spark, data_dir, "playlists"))
    return results.select("request_id", "pid", "found", "name", "tracks")


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact total and eligible playlist counts, and the mean, median and maximum playlist length."""
    return profiling.compute_exact_profile(read_table(spark, data_dir, "playlists"))


def corpus_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct track count, distinct set count and length percentiles in a single pass."""
    return profiling.compute_approximate_profile(
        read_table(spark, data_dir, "playlists")
    )


def frequent_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with at least 0.1% of all additions, which cause bucket skew, and report their playlist reach."""
    return profiling.find_frequent_tracks(read_table(spark, data_dir, "track_adds"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-playlist counts of tracks with a catalog entry, with an artist and with valid audio features."""
    playlists, catalog = (
        read_table(spark, data_dir, name) for name in ("playlists", "track_catalog")
    )
    return describe_playlists(playlists, catalog).drop("artists", "sound")


def corpus_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the corpus table and return the updated corpus."""
    corpus = corpus_table(spark, new_scratch_path(spark, "corpus"))
    corpus.replace(read_table(spark, data_dir, "playlists"))
    merge_updates(corpus, read_table(spark, data_dir, "playlist_updates"))
    return corpus.read()

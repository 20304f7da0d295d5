"""Queries for building, maintaining and inspecting the LSH bucket index."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs import index as jobs
from kindred.operators import diagnostics
from kindred.operators.lsh_join import signatures
from kindred.plans.scratch import new_scratch_path
from kindred.queries.inputs import load_existing_index
from kindred.settings import Banding
from kindred.sources.database import DatabaseIndex, get_database_url
from kindred.sources.staging import stage_corpus
from kindred.sources.stored_index import StoredIndex
from kindred.sources.tables import read_table

log = logging.getLogger(__name__)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MinHash signature of each non-empty playlist."""
    return signatures(read_table(spark, data_dir, "playlists"))


def index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new stored index from the NDJSON corpus and return its entries."""
    index = StoredIndex(spark, new_scratch_path(spark, "index"))
    jobs.build_index(
        stage_corpus(read_table(spark, data_dir, "playlists")), index, fresh=True
    )
    return index.read()


def index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the corpus to the existing index and return each entry with its occurrence count."""
    index = load_existing_index(spark, data_dir)
    jobs.build_index(stage_corpus(read_table(spark, data_dir, "playlists")), index)
    return diagnostics.entry_copies(index.read())


def index_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the existing index without duplicates and return its entries."""
    index = load_existing_index(spark, data_dir)
    jobs.compact_index(index)
    return index.read()


def index_resume_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing playlists and bands into the existing index and return the added entries."""
    return jobs.resume_build(
        read_table(spark, data_dir, "playlists"), load_existing_index(spark, data_dir)
    )


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the existing index and return each entry with its occurrence count."""
    index = load_existing_index(spark, data_dir)
    jobs.upsert_index(read_table(spark, data_dir, "playlist_updates"), index)
    return diagnostics.entry_copies(index.read())


def index_reband(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index with 32 bands of 4 rows from stored signatures, without rereading the corpus."""
    signature_table = jobs.save_signatures(
        read_table(spark, data_dir, "playlists"), new_scratch_path(spark, "signatures")
    )
    index = StoredIndex(
        spark, new_scratch_path(spark, "index"), Banding(bands=32, rows=4)
    )
    jobs.rebuild_with_banding(signature_table, index)
    return index.read()


def index_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing index into a SQL database and return per-band statistics for the loaded table."""
    return jobs.load_database(
        read_table(spark, data_dir, "lsh_buckets"),
        DatabaseIndex(spark, get_database_url(spark)),
    )


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries, distinct entries, playlists and buckets in the index."""
    return diagnostics.summary(read_table(spark, data_dir, "lsh_buckets"))


def index_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the index schema and return the first five rows."""
    index = read_table(spark, data_dir, "lsh_buckets")
    log.info("index columns: %s", index.dtypes)
    return diagnostics.preview(index)


def index_entries_per_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 playlists by index entry count."""
    return diagnostics.most_entries(read_table(spark, data_dir, "lsh_buckets"))


def index_unique_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 playlists by distinct bucket hash count."""
    return diagnostics.most_distinct_hashes(read_table(spark, data_dir, "lsh_buckets"))


def index_hot_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest buckets."""
    return diagnostics.hot_buckets(read_table(spark, data_dir, "lsh_buckets"))


def index_shared_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 playlist pairs by number of shared index entries."""
    return diagnostics.most_shared_entries(read_table(spark, data_dir, "lsh_buckets"))


def index_entry_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of entries per playlist to detect duplicate and interrupted builds."""
    return diagnostics.entry_histogram(read_table(spark, data_dir, "lsh_buckets"))


def index_isolated_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed playlists that have no candidate matches."""
    return diagnostics.isolated_playlists(read_table(spark, data_dir, "lsh_buckets"))


def index_band_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each band's bucket skew and the number of comparisons a full pair search would require."""
    return diagnostics.band_load(read_table(spark, data_dir, "lsh_buckets"))


def index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index with the corpus, reporting matching, missing, stale and duplicate entries per pid."""
    return diagnostics.audit(
        read_table(spark, data_dir, "lsh_buckets"),
        read_table(spark, data_dir, "playlists"),
    )

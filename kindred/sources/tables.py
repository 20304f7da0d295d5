"""Schemas and reader for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

# Read schema for each table. Explicit schemas avoid a schema inference job per read and pin the column types.
SCHEMAS = {
    "playlists": "pid bigint, name string, tracks array<string>",
    "playlist_updates": (
        "update_id bigint, pid bigint, deleted boolean, name string, tracks array<string>,"
        " modified_at timestamp, received_at timestamp"
    ),
    "track_adds": "pid bigint, track_uri string, added_at timestamp",
    "track_catalog": (
        "track_uri string, artist_uri string, recording_id bigint,"
        " audio struct<energy: double, valence: double, danceability: double, acousticness: double>"
    ),
    "search_requests": "request_id bigint, pid bigint, tracks array<string>, requested_at timestamp",
    "pair_reviews": "review_id bigint, pid_a bigint, pid_b bigint, is_duplicate boolean",
    "lsh_buckets": "band_id int, bucket_hash string, pid bigint",
    "slice_files": "file_name string, body string",
    "slice_archives": "archive_name string, content binary",
    "corpus_lines": "file_name string, line_no bigint, line string",
    "pair_lines": "file_name string, line_no bigint, line string",
    "documents": "doc_id bigint, text string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

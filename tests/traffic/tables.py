"""Materialized test tables of high-entropy strings, so compression cannot mask shuffle volume."""

from pyspark.sql import DataFrame, SparkSession

from kindred.plans.scratch import materialize

TRACK_BYTES = 32


def make_stored_playlists(
    spark: SparkSession, count: int, length: int, track_expr: str = "id || ' ' || n"
) -> DataFrame:
    """Generate playlists and materialize them across multiple files.

    `track_expr` is a SQL expression that identifies the track at position `n` of playlist `id`.
    """
    tracks_sql = (
        f"transform(sequence(1, {length}), n -> md5(string({track_expr}))) AS tracks"
    )
    return materialize(spark.range(count).selectExpr("id AS pid", tracks_sql))

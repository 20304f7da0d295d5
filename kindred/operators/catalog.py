"""Compare playlists using track catalog metadata: artists, recordings and audio features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kindred.functions.sets import item_set, jaccard
from kindred.operators.distinct_sets import DistinctSets, verify
from kindred.operators.exact_join import find_exact_pairs, find_exact_set_pairs
from kindred.plans.joins import (
    broadcast_or_salted_join,
    lookup_join_both_sides,
    try_prefilter_by_keys,
)
from kindred.plans.partitioning import repartition_if_few_files
from kindred.plans.scratch import materialize
from kindred.settings import LOOSE_THRESHOLD, THRESHOLD

AUDIO_FEATURES = ("energy", "valence", "danceability", "acousticness")


def distance(vector_a: str, vector_b: str) -> Column:
    """Return the Euclidean distance between two audio feature vector columns."""
    sum_of_squares = " + ".join(
        f"pow({vector_a}[{axis}] - {vector_b}[{axis}], 2)"
        for axis in range(len(AUDIO_FEATURES))
    )
    return expr(f"sqrt({sum_of_squares})")


def _join_catalog(sets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode sets to one row per `pid` and track, and left join the catalog columns and a `listed` flag.

    An empty set produces one row that is null except for `pid`.
    """
    tracks = sets.selectExpr("pid", "explode_outer(items) AS track_uri")
    uri_bytes_sql = (
        "sum(octet_length(track_uri) + coalesce(octet_length(artist_uri), 0))"
    )
    row_count, content_bytes = catalog.selectExpr("count(*)", uri_bytes_sql).first()
    return broadcast_or_salted_join(
        tracks,
        catalog.selectExpr("*", "true AS listed"),
        row_count,
        "track_uri",
        "pid",
        "left",
        content_bytes,
    )


def describe_sets(sets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate the `items` of each `pid` into catalog coverage counts, `artists` and an audio vector (`sound`).

    A track's audio is usable if all its features are in [0, 1]. `sound` is the mean feature vector of the
    usable tracks, and contains nulls if there are none.
    """
    usable_predicate = " AND ".join(
        f"audio.{name} BETWEEN 0 AND 1" for name in AUDIO_FEATURES
    )
    audio_means_sql = ", ".join(
        f"avg(if(usable, audio.{name}, null))" for name in AUDIO_FEATURES
    )
    return (
        _join_catalog(sets, catalog)
        .selectExpr("*", f"{usable_predicate} AS usable")
        .groupBy("pid")
        .agg(
            expr("int(count(track_uri)) AS distinct_tracks"),
            expr("int(count(listed)) AS listed"),
            expr("int(count(artist_uri)) AS with_artist"),
            expr("int(count_if(usable)) AS with_audio"),
            expr("collect_set(artist_uri) AS artists"),
            expr(f"array({audio_means_sql}) AS sound"),
        )
    )


def describe_playlists(playlists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply `describe_sets` to every playlist in a corpus."""
    return describe_sets(
        repartition_if_few_files(playlists, "pid").select(
            "pid", item_set("tracks").alias("items")
        ),
        catalog,
    )


def compute_hybrid_scores(
    corpus: DistinctSets, catalog: DataFrame, threshold: float = LOOSE_THRESHOLD
) -> DataFrame:
    """Rescore the loosely similar pairs: `hybrid` is the mean of their track, artist and audio scores."""
    pairs = materialize(
        find_exact_set_pairs(corpus, threshold).select("set_a", "set_b", "jaccard")
    )
    prefiltered_sets = try_prefilter_by_keys(
        corpus.lists, pairs.selectExpr("explode(array(set_a, set_b)) AS pid"), "pid"
    )
    features = materialize(
        describe_sets(prefiltered_sets, catalog).selectExpr(
            "pid AS set_id", "artists", "sound"
        )
    )
    scores = {
        "artist_jaccard": jaccard("artists_a", "artists_b"),
        "audio_score": 1 - distance("sound_a", "sound_b") / 2,
    }
    mean_score = expr(
        "coalesce((jaccard + artist_jaccard + audio_score) / 3, (jaccard + artist_jaccard) / 2)"
    )
    scored = (
        lookup_join_both_sides(pairs, features, "set_id")
        .withColumns(scores)
        .withColumn("hybrid", mean_score)
    )
    return corpus.playlist_pairs(scored, "jaccard", *scores, "hybrid")


def find_pairs_by_recording(
    corpus: DistinctSets, catalog: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Find all similar pairs, treating reissues of a recording as one track.

    Each pair is scored with both `recording_jaccard` and `track_jaccard`.
    """
    recording_key_sql = "coalesce('recording ' || recording_id, 'track ' || track_uri)"
    tracks = _join_catalog(corpus.sets.withColumnRenamed("set_id", "pid"), catalog)
    recordings = DistinctSets.of(
        tracks.groupBy("pid").agg(expr(f"collect_list({recording_key_sql}) AS tracks"))
    )
    pairs = find_exact_pairs(recordings, threshold).toDF(
        "set_a", "set_b", "recording_jaccard"
    )
    pairs = pairs.union(corpus.self_pairs.selectExpr("*", "1D"))
    scored = verify(pairs, corpus, corpus, threshold=0).withColumnRenamed(
        "jaccard", "track_jaccard"
    )
    return corpus.playlist_pairs(scored, "recording_jaccard", "track_jaccard")

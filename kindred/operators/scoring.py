"""Similarity scoring for a given list of playlist pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.functions.minhash import agreeing, signature
from kindred.functions.sets import item_set
from kindred.operators.distinct_sets import score
from kindred.plans.joins import lookup_join_both_sides, try_prefilter_by_keys
from kindred.plans.partitioning import repartition_if_few_files
from kindred.plans.scratch import materialize
from kindred.settings import NUM_HASHES


def get_sets_for_pairs(pairs: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return `pid` and `items` for the playlists referenced by `pid_a` or `pid_b`. Others may also be included."""
    referenced_ids = pairs.selectExpr("explode(array(pid_a, pid_b)) AS pid")
    playlist_tracks = repartition_if_few_files(
        try_prefilter_by_keys(playlists.select("pid", "tracks"), referenced_ids, "pid")
    )
    return playlist_tracks.select("pid", item_set("tracks").alias("items"))


def score_pairs(pairs: DataFrame, playlists: DataFrame) -> DataFrame:
    """Add the exact `shared`, `combined` and `jaccard` to each pair; nulls if a playlist is unknown."""
    sets = playlists.select("pid", item_set("tracks").alias("items"))
    return score(lookup_join_both_sides(pairs, sets, "pid", "left")).select(
        *pairs.columns, "shared", "combined", "jaccard"
    )


def estimate_pairs(
    pairs: DataFrame, playlists: DataFrame, num_hashes: int = NUM_HASHES
) -> DataFrame:
    """Add `agreeing`, the MinHash `estimate` and the exact `jaccard` to each pair of non-empty playlists."""
    signatures_df = materialize(
        get_sets_for_pairs(pairs, playlists).withColumn(
            "signature", signature("items", num_hashes)
        )
    )
    joined_pairs = lookup_join_both_sides(
        pairs, signatures_df.filter("signature IS NOT NULL"), "pid"
    )
    scored_pairs = score(joined_pairs).withColumn(
        "agreeing", agreeing("signature_a", "signature_b")
    )
    return scored_pairs.select(
        *pairs.columns,
        "agreeing",
        expr(f"agreeing / {num_hashes} AS estimate"),
        "jaccard",
    )

"""Approximate Jaccard joins using MinHash LSH: only sets whose signatures match on a full band are compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, size

from kindred.functions.minhash import agreeing, bucket_hashes, signature
from kindred.functions.sets import item_set
from kindred.operators.blocking import BlockingStrategy
from kindred.operators.distinct_sets import DistinctSets, with_set_contents
from kindred.operators.exact_join import verify_corpus_pairs
from kindred.plans.partitioning import (
    repartition_if_few_files,
    with_column_computed_once,
)
from kindred.settings import DEFAULT_BANDING, NUM_HASHES, THRESHOLD, Banding


def compute_playlist_signatures(
    playlists: DataFrame, num_hashes: int = NUM_HASHES
) -> DataFrame:
    """Return the `pid` and `signature` of every playlist. The signature is null for playlists with no tracks."""
    playlist_tracks = repartition_if_few_files(playlists.select("pid", "tracks"), "pid")
    return playlist_tracks.select(
        "pid", signature(item_set("tracks"), num_hashes).alias("signature")
    )


def signatures(playlists: DataFrame, num_hashes: int = NUM_HASHES) -> DataFrame:
    """Return the `pid` and `signature` of every playlist with at least one non-null track."""
    return compute_playlist_signatures(
        playlists.filter("exists(tracks, track -> track IS NOT NULL)"), num_hashes
    )


def build_index_entries(
    signatures_df: DataFrame, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return one row (`band_id`, `bucket_hash`, `pid`) per band of every non-null `signature`."""
    return signatures_df.select(
        posexplode(bucket_hashes("signature", banding)).alias("band_id", "bucket_hash"),
        "pid",
    )


class LshBlocking(BlockingStrategy):
    """Blocking on LSH buckets. Emits each colliding pair once per `banding_id`, with its `shared_bands`.

    As in the persisted index, the bucket key is a 128-bit hash of the band. These keys are only used
    within the job, so Spark's built-in hash function is sufficient.
    """

    keys = ("bucket_low", "bucket_high", "banding_id")

    def __init__(self, *bandings: Banding):
        self.bandings = bandings

    def entries(self, sets: DataFrame) -> DataFrame:
        band_specs_sql = ", ".join(
            f"struct({banding_id} AS banding_id, {start + 1} AS band_start, {banding.rows} AS band_rows)"
            for banding_id, banding in enumerate(self.bandings)
            for start in range(banding.first_seed, banding.num_hashes, banding.rows)
        )
        band_sql = "band_start, slice(signature, band_start, band_rows)"
        return sets.selectExpr(
            "set_id", "signature", f"inline(array({band_specs_sql}))"
        ).selectExpr(
            "set_id",
            "banding_id",
            f"xxhash64(0, {band_sql}) AS bucket_low",
            f"xxhash64(1, {band_sql}) AS bucket_high",
        )

    def most_entries(self, sets: DistinctSets) -> int:
        return sets.list_count * sum(banding.bands for banding in self.bandings)

    def candidates(self, joined_entries: DataFrame) -> DataFrame:
        return joined_entries.groupBy("set_a", "set_b", "banding_id").agg(
            expr("int(count(*)) AS shared_bands")
        )


def find_colliding_set_pairs(
    corpus: DistinctSets, bandings: Sequence[Banding] = (DEFAULT_BANDING,)
) -> DataFrame:
    """Return the colliding set pairs and their `shared_bands` for each `banding_id` (an index into `bandings`)."""
    band_counts_sql = ", ".join(str(banding.bands) for banding in bandings)
    return (
        LshBlocking(*bandings)
        .pairs(corpus)
        .union(
            corpus.self_pairs.selectExpr("*", f"posexplode(array({band_counts_sql}))")
        )
    )


def find_lsh_set_pairs(
    corpus: DistinctSets,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Return the colliding set pairs whose exact score reaches the threshold."""
    return verify_corpus_pairs(
        find_colliding_set_pairs(corpus, [banding]).select("set_a", "set_b"),
        corpus,
        threshold,
    )


def find_candidate_pairs(
    playlists: DataFrame, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return all colliding playlist pairs `pid_a < pid_b`, unverified, with their `shared_bands`."""
    corpus = DistinctSets.of(playlists, banding.num_hashes)
    return corpus.playlist_pairs(
        find_colliding_set_pairs(corpus, [banding]), "shared_bands"
    )


def find_lsh_pairs(
    playlists: DataFrame,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Return the colliding playlist pairs `pid_a < pid_b` whose exact `jaccard` reaches the threshold."""
    corpus = DistinctSets.of(playlists, banding.num_hashes)
    return corpus.playlist_pairs(
        find_lsh_set_pairs(corpus, threshold, banding), "jaccard"
    )


def find_estimated_pairs(
    signatures_df: DataFrame,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Return the colliding pairs whose MinHash `estimate` reaches the threshold, using only `pid` and `signature`."""
    sketches = DistinctSets.of_signatures(signatures_df)
    candidates = find_colliding_set_pairs(sketches, [banding]).select("set_a", "set_b")
    estimate = agreeing("signature_a", "signature_b") / size("signature_a")
    estimated_pairs = with_column_computed_once(
        with_set_contents(candidates, sketches, sketches), "estimate", estimate
    )
    return sketches.playlist_pairs(
        estimated_pairs.filter(col("estimate") >= threshold), "estimate"
    )

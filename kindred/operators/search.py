"""Similarity search for playlists, using a stored LSH index or an exhaustive comparison.

Queries are deduplicated, so each distinct set is searched once regardless of how many requests or duplicates
share it. The index and corpus can be DataFrames or keyed tables; keyed table reads are pruned to the required keys.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, from_json, lit

from kindred.functions.minhash import hash_bands, compute_segment_signatures
from kindred.functions.sets import item_set
from kindred.operators.distinct_sets import (
    DistinctSets,
    filter_by_threshold,
    eligible,
    expand_to_playlists,
    score,
)
from kindred.operators.exact_join import (
    encode_if_collision_free,
    find_exact_set_matches,
)
from kindred.operators.lsh_join import build_index_entries
from kindred.plans import pruning
from kindred.plans.joins import (
    broadcast_or_salted_join,
    lookup_join,
    fits_broadcast,
    try_prefilter_by_keys,
    probe_join,
)
from kindred.plans.partitioning import sort_without_recompute, repartition_across_tasks
from kindred.plans.pruning import (
    Table,
    read_all_rows,
    prune_by_keys,
    lookup_rows,
    lookup_values,
)
from kindred.plans.ranking import rank_within_group, top_per_group
from kindred.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from kindred.settings import DEFAULT_BANDING, THRESHOLD, Banding

# Each candidate pair shuffles a full set. Above this many pairs per set, integer-encoding the sets is worth the cost.
ENCODING_MIN_PAIRS_PER_SET = 2

_BUCKET_COLUMNS = ["band_id", "bucket_hash"]


class UnknownPlaylistError(KeyError):
    """Raised when the pid of a single-playlist search is not in the corpus."""


def lookup(requests: DataFrame, playlists: Table) -> DataFrame:
    """Left-join requests to playlists on `pid`, adding a `found` flag for whether the playlist exists."""
    request_count = requests.count()
    flagged = prune_by_keys(
        playlists, requests.select("pid"), request_count
    ).withColumn("found", lit(True))
    return lookup_join(requests, request_count, {"pid": flagged}, "left").fillna(
        False, ["found"]
    )


def probe_index(
    queries: DistinctSets, index: Table, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return one row (`set_a`, `pid_b`, `band_id`) per index entry that shares a bucket with a query set."""
    probes = build_index_entries(
        queries.sets.withColumnRenamed("set_id", "pid"), banding
    ).withColumnRenamed("pid", "set_a")
    probe_count = queries.list_count * banding.bands
    if fits_broadcast(probe_count):
        entries = prune_by_keys(index, probes.select(_BUCKET_COLUMNS), probe_count)
    else:
        # Materialize both sides because a tiled join reads each of them twice.
        probes = materialize(probes)
        entries = materialize(
            prune_by_keys(index, probes.select(_BUCKET_COLUMNS), probe_count)
        )
    return probe_join(probes, entries, _BUCKET_COLUMNS, probe_count).selectExpr(
        "set_a", "pid AS pid_b", "band_id"
    )


def find_index_candidates(
    queries: DistinctSets, index: Table, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return the candidates (`pid_b`) and `shared_bands` for each query playlist (`pid_a`), excluding self-matches."""
    shared_bands = expr("int(count(DISTINCT band_id)) AS shared_bands")
    candidates = (
        probe_index(queries, index, banding).groupBy("set_a", "pid_b").agg(shared_bands)
    )
    return (
        expand_to_playlists(candidates, a=queries)
        .filter("pid_a != pid_b")
        .select("pid_a", "pid_b", "shared_bands")
    )


def _materialize_candidates(pairs: DataFrame) -> tuple[DataFrame, int, bool]:
    """Materialize candidate pairs (`set_a`, `pid_b`); return them, their count and whether to encode their sets."""
    set_count_sql = "approx_count_distinct(set_a) + approx_count_distinct(pid_b)"
    pairs, metrics = materialize_with_metrics(
        pairs, pairs="count(*)", ends=set_count_sql
    )
    return (
        pairs,
        metrics["pairs"],
        metrics["pairs"] > ENCODING_MIN_PAIRS_PER_SET * metrics["ends"],
    )


def score_index_candidates(
    queries: DistinctSets,
    index: Table,
    playlists: Table,
    banding: Banding = DEFAULT_BANDING,
    min_entries: int = 0,
) -> DataFrame:
    """Compute the exact `jaccard` between each query set (`set_a`) and each of its index candidates (`pid_b`).

    Candidates that are missing from `playlists` or have fewer than `min_entries` entries are dropped. The
    rest are scored on their current tracks. When many queries share candidates, as in a cluster of
    near-duplicates, the sets are integer-encoded before the shuffle, which does not change the scores.
    """
    candidates, pair_count, should_encode = _materialize_candidates(
        probe_index(queries, index, banding).select("set_a", "pid_b").distinct()
    )
    candidate_ids = candidates.selectExpr("pid_b AS pid")
    candidate_playlists = eligible(
        prune_by_keys(playlists, candidate_ids, pair_count), min_entries
    )
    query_sets = queries.lists.select("pid", "items")
    candidate_sets = candidate_playlists.select(
        "pid", item_set("tracks").alias("items")
    )
    if should_encode:
        query_sets, candidate_sets = encode_if_collision_free(
            query_sets,
            materialize(try_prefilter_by_keys(candidate_sets, candidate_ids, "pid")),
        )
    tables = {
        "set_a": query_sets.toDF("set_a", "items_a"),
        "pid_b": candidate_sets.toDF("pid_b", "items_b"),
    }
    return score(lookup_join(candidates, pair_count, tables)).select(
        "set_a", "pid_b", "jaccard"
    )


def count_candidates(targets: DistinctSets, candidates: DataFrame) -> DataFrame:
    """Count the index `candidates` for the set of each target `pid`, excluding the target itself."""
    counts_per_set = candidates.groupBy(col("set_a").alias("set_id")).count()
    self_match_flags = candidates.selectExpr(
        "set_a AS set_id", "pid_b AS pid", "1 AS itself"
    )
    counts = targets.per_playlist(counts_per_set).join(
        self_match_flags, ["set_id", "pid"], "left"
    )
    return counts.selectExpr(
        "pid", "coalesce(count, 0) - coalesce(itself, 0) AS candidates"
    )


def find_pairs_via_index(
    queries: DistinctSets,
    index: Table,
    playlists: Table,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Return the similar pairs (`pid_a < pid_b`) found by probing the index with the query playlists.

    The queries must be a subset of `playlists`. Each pair of query sets is scored once, regardless of
    how many duplicates they have or which side matched the other.
    """
    candidates = (
        probe_index(queries, index, banding)
        .selectExpr("set_a", "pid_b AS pid")
        .distinct()
    )
    candidates = broadcast_or_salted_join(
        candidates, queries.copied, queries.copied_count, "pid", "set_a", "left"
    )
    # Every indexed playlist matches itself, but a self-match only yields a pair if the playlist has duplicates.
    candidates = candidates.filter("pid != set_a OR copies > 1")
    pair_key_sql = "sort_array(array(set_a, coalesce(set_id, pid))) AS ends"
    candidates, pair_count, should_encode = _materialize_candidates(
        candidates.selectExpr("set_a", "pid AS pid_b", pair_key_sql)
    )

    lookup_keys = candidates.selectExpr("explode(ends) AS pid")
    sets = prune_by_keys(playlists, lookup_keys, 2 * pair_count).select(
        "pid", item_set("tracks").alias("items")
    )
    if should_encode:
        [sets] = encode_if_collision_free(
            materialize(try_prefilter_by_keys(sets, lookup_keys, "pid"))
        )
    elif not isinstance(playlists, DataFrame):
        # Materialize so that both sides of the pairs reuse a single lookup.
        sets = materialize(sets)
    tables = {f"end_{side}": sets.toDF(f"end_{side}", f"items_{side}") for side in "ab"}
    pairs = candidates.selectExpr("ends[0] AS end_a", "ends[1] AS end_b").distinct()
    hits = filter_by_threshold(
        score(lookup_join(pairs, pair_count, tables)), threshold
    ).selectExpr("array(end_a, end_b) AS ends", "jaccard")
    matches = expand_to_playlists(
        broadcast_or_salted_join(candidates, hits, pair_count, "ends", "pid_b"),
        a=queries,
    ).filter("pid_a != pid_b")
    return matches.selectExpr(
        "least(pid_a, pid_b) AS pid_a", "greatest(pid_a, pid_b) AS pid_b", "jaccard"
    ).distinct()


def find_hits_exhaustively(
    queries: DistinctSets,
    corpus: DistinctSets,
    threshold: float = THRESHOLD,
    inclusive: bool = True,
) -> DataFrame:
    """Return every playlist (`pid_b`) whose `jaccard` with a query set (`set_a`) passes the threshold."""
    matches = filter_by_threshold(
        find_exact_set_matches(queries, corpus, threshold), threshold, inclusive
    )
    return expand_to_playlists(
        matches.select("set_a", "set_b", "jaccard"), b=corpus
    ).drop("set_b")


def rank_hits(
    requests: DataFrame, queries: DistinctSets, hits: DataFrame, hit_count: int
) -> DataFrame:
    """Join up to `hit_count` query set hits to their requests and rank them: `request_id`, `pid`, `jaccard`, `rank`.

    In `requests`, `query` identifies the request's track list in `queries`, and `pid` is the target
    playlist, if any, which is excluded from its own hits.
    """
    sets = queries.members.selectExpr("pid AS query", "set_id AS set_a")
    request_sets = broadcast_or_salted_join(
        requests.select("request_id", "pid", "query"),
        sets,
        queries.list_count,
        "query",
        "request_id",
    )
    request_hits = (
        probe_join(
            hits,
            repartition_across_tasks(
                request_sets.select("request_id", "pid", "set_a"), "request_id"
            ),
            ["set_a"],
            hit_count,
        )
        .filter("pid_b IS DISTINCT FROM pid")
        .selectExpr("request_id", "pid_b AS pid", "jaccard")
    )
    return rank_within_group(
        request_hits, ["request_id"], [desc("jaccard"), "pid"], hit_count
    )


def summarize_hits(
    requests: DataFrame, queries: DistinctSets, hits: DataFrame
) -> DataFrame:
    """Aggregate each request's hits into `hits`, `best_pid` and `best_jaccard`, without expanding them per request.

    `requests` has the same schema as in `rank_hits`. Only the top two hits per set are needed, since
    a request excludes at most one (its self-match).
    """
    hits, hit_count = materialize_with_count(hits)
    top_hits = top_per_group(hits, ["set_a"], [desc("jaccard"), "pid_b"], 2)
    summaries, set_count = materialize_with_count(
        top_hits.groupBy("set_a")
        .agg(expr("sort_array(collect_list(struct(rank, pid_b, jaccard))) AS leaders"))
        .join(hits.groupBy("set_a").count(), "set_a")
    )
    self_match_flags = hits.selectExpr("array(set_a, pid_b) AS ends", "1 AS own")
    request_sets = requests.join(
        queries.members.selectExpr("pid AS query", "set_id AS set_a"), "query", "left"
    )
    request_sets = broadcast_or_salted_join(
        request_sets.selectExpr("*", "array(set_a, pid) AS ends"),
        summaries,
        set_count,
        "set_a",
        "query",
        "left",
    )
    return (
        broadcast_or_salted_join(
            request_sets, self_match_flags, hit_count, "ends", "query", "left"
        )
        .selectExpr(
            "*",
            "get(filter(leaders, hit -> hit.pid_b IS DISTINCT FROM pid), 0) AS best",
        )
        .selectExpr(
            *requests.columns,
            "coalesce(count, 0) - coalesce(own, 0) AS hits",
            "best.pid_b AS best_pid",
            "best.jaccard AS best_jaccard",
        )
    )


def find_closest_matches(
    queries: DistinctSets, corpus: DistinctSets, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the exact number of corpus `matches`, the `best_pid` and the `best_jaccard` for each query `pid`."""
    matches = corpus.with_copies(
        find_exact_set_matches(queries, corpus, threshold), "b"
    )
    summaries = matches.groupBy(col("set_a").alias("set_id")).agg(
        expr("sum(copies_b) AS matches"),
        expr("min_by(set_b, struct(-jaccard, set_b)) AS best_pid"),
        expr("max(jaccard) AS best_jaccard"),
    )
    return (
        queries.per_playlist(summaries)
        .fillna(0, ["matches"])
        .select("pid", "matches", "best_pid", "best_jaccard")
    )


def get_target_set(playlists: Table, pid: int) -> list[str]:
    """Return a playlist's distinct non-null tracks. Raises `UnknownPlaylistError` if `pid` is not in the corpus."""
    track_lists = lookup_values(playlists, ["pid"], [(int(pid),)], "tracks", limit=1)
    if not track_lists:
        raise UnknownPlaylistError(f"unknown playlist {pid}")
    return [track for track in dict.fromkeys(track_lists[0] or []) if track is not None]


def _find_hits_for_playlist(
    playlists: DataFrame, pid: int, items: list[str], threshold: float, inclusive: bool
) -> DataFrame:
    target = from_json(lit(json.dumps(items)), "array<string>")
    candidates = playlists.filter(
        f"pid != {int(pid)}L AND array_size(tracks) >= {int(threshold * len(items))}"
    )
    scored = score(
        candidates.select(
            "pid", item_set("tracks").alias("items_a"), target.alias("items_b")
        )
    )
    return filter_by_threshold(scored, threshold, inclusive).select("pid", "jaccard")


def search_one_exhaustively(
    playlists: Table, pid: int, threshold: float = THRESHOLD, inclusive: bool = False
) -> DataFrame:
    """Score one playlist against the whole corpus in a single scan; return hits (`pid`, `jaccard`), best first."""
    hits = _find_hits_for_playlist(
        read_all_rows(playlists),
        pid,
        get_target_set(playlists, pid),
        threshold,
        inclusive,
    )
    return sort_without_recompute(hits, desc("jaccard"), "pid")


def search_one(
    playlists: Table,
    index: Table,
    pid: int,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> tuple[DataFrame, int]:
    """Search the index for one playlist; return its hits (`pid`, `jaccard`), best first, and its candidate count.

    The target's buckets are pushed down as a filter on the index scan, and its candidate ids on the corpus scan.
    Keyed tables open only the files for those keys and skip the non-matching row groups within them.
    """
    items = get_target_set(playlists, pid)
    signatures = compute_segment_signatures(
        pa.array(items, pa.string()), np.array([len(items)]), banding.num_hashes
    )
    buckets = list(enumerate(hash_bands(signatures, banding)[0].as_py() or []))
    limit = banding.bands * pruning.FILTER_KEYS
    entries = lookup_values(index, _BUCKET_COLUMNS, buckets, "pid", limit)
    candidate_keys = list(zip(sorted(set(entries) - {pid})))
    if len(entries) == limit or len(candidate_keys) > pruning.FILTER_KEYS:
        candidate_entries = lookup_rows(index, _BUCKET_COLUMNS, buckets).filter(
            f"pid != {int(pid)}L"
        )
        candidates, candidate_count = materialize_with_count(
            candidate_entries.select("pid").distinct()
        )
        candidate_playlists = prune_by_keys(
            playlists, candidates, candidate_count
        ).join(candidates, "pid", "left_semi")
        hits = _find_hits_for_playlist(
            candidate_playlists, pid, items, threshold, inclusive=True
        )
        return sort_without_recompute(hits, desc("jaccard"), "pid"), candidate_count
    hits = _find_hits_for_playlist(
        lookup_rows(playlists, ["pid"], candidate_keys),
        pid,
        items,
        threshold,
        inclusive=True,
    )
    # The limit never drops rows. It lets Spark plan a top-k sort, which avoids a shuffle.
    return hits.orderBy(desc("jaccard"), "pid").limit(len(candidate_keys)), len(
        candidate_keys
    )

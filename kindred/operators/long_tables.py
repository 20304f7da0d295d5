"""Similarity joins on sets of any size, stored in long format with one row per member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr

from kindred.functions.sets import item_set
from kindred.operators.distinct_sets import (
    DistinctSets,
    filter_by_threshold,
    eligible,
    canonicalize_pairs,
)
from kindred.operators.exact_join import PrefixBounds, find_exact_set_pairs
from kindred.plans.joins import (
    broadcast_or_salted_join,
    self_join_on_keys,
    probe_join,
    with_side_suffix,
    with_group_totals,
)
from kindred.plans.ranking import rank_within_group
from kindred.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from kindred.settings import LOOSE_THRESHOLD, MIN_ENTRIES, THRESHOLD

# Maximum number of rows per set to collect into an array. Larger sets stay distributed across tasks.
ARRAY_ROWS = 10_000


def clean_track_adds(track_adds: DataFrame) -> DataFrame:
    """Drop track-add events with a null `track_uri` and deduplicate the rest."""
    return (
        track_adds.filter("track_uri IS NOT NULL")
        .select("pid", "track_uri", "added_at")
        .distinct()
    )


def assemble_playlists(track_adds: DataFrame) -> DataFrame:
    """Return one row per `pid`, with its `tracks` ordered by `added_at`, nulls last."""
    sorted_tracks_sql = "sort_array(collect_list(struct(added_at IS NULL, added_at, track_uri))).track_uri AS tracks"
    return clean_track_adds(track_adds).groupBy("pid").agg(expr(sorted_tracks_sql))


def find_exact_pairs_from_rows(
    rows: DataFrame, threshold: float = THRESHOLD, min_rows: int = 1
) -> DataFrame:
    """Return all similar pairs among sets with at least `min_rows` rows (`pid`, non-null `item`).

    The output columns are `pid_a < pid_b`, `shared` and `jaccard`.
    """
    rows = rows.filter("pid IS NOT NULL")
    # Only large sets need counting up front. Shortlist them by ID hash, which is cheaper to shuffle than the ID.
    hashed = rows.withColumn("id_hash", F.hash("pid"))
    hot_hashes = (
        hashed.groupBy("id_hash").count().filter(f"count > {ARRAY_ROWS}").drop("count")
    )
    counts = (
        broadcast_or_salted_join(
            hashed, *materialize_with_count(hot_hashes), "id_hash", "item"
        )
        .groupBy("pid")
        .count()
    )
    counts, metrics = materialize_with_metrics(
        counts.filter(f"count > {ARRAY_ROWS}"),
        sets="count(*)",
        largest="coalesce(max(count), 0)",
        id_bytes="sum(octet_length(string(pid)))",
    )
    rows_with_counts = broadcast_or_salted_join(
        rows, counts, metrics["sets"], "pid", "item", "left", metrics["id_bytes"]
    )

    small_sets = (
        rows_with_counts.filter("count IS NULL")
        .groupBy("pid")
        .agg(expr("collect_list(item) AS tracks"))
    )
    corpus = DistinctSets.of(eligible(small_sets, min_rows))
    pairs = corpus.playlist_pairs(
        find_exact_set_pairs(corpus, threshold), "shared", "jaccard"
    )
    pairs = pairs.withColumn("shared", expr("bigint(shared)"))
    if not metrics["sets"] or metrics["largest"] < min_rows:
        return pairs
    return pairs.union(
        _find_large_set_pairs(
            rows_with_counts.filter(f"count >= {min_rows}"), corpus, threshold
        )
    )


def _select_prefix_rows(
    members: DataFrame, bounds: PrefixBounds, largest: int
) -> DataFrame:
    """Return each set's prefix rows with their suffix length (`rest`), without collecting any set or item in one task."""
    with_frequencies = materialize(
        with_group_totals(members, ["item"], "set_id", frequency=("sum", "1"))
    )
    ranked = rank_within_group(
        with_frequencies, ["set_id"], [desc("frequency"), "item"], largest
    ).withColumnRenamed("rank", "rest")
    return materialize(
        ranked.filter(f"frequency > 1 AND rest >= {bounds.least_rest!r}D * size").drop(
            "frequency"
        )
    )


def _find_large_set_pairs(
    rows: DataFrame, small_sets: DistinctSets, threshold: float
) -> DataFrame:
    """Run a long-format prefix-filter join between the large sets and all sets big enough to match one."""
    large_set_rows = with_group_totals(
        rows.select("pid", "item").distinct(), ["pid"], "item", size=("sum", "1")
    )
    large_set_rows = large_set_rows.selectExpr(
        "pid AS set_id", "size", "item", "true AS is_large"
    )
    large_set_rows, sizes = materialize_with_metrics(
        large_set_rows,
        smallest="min(size)",
        largest=f"greatest(max(size), {ARRAY_ROWS})",
    )
    eligible_small_sets = small_sets.lists.filter(
        f"size >= {int(threshold * sizes['smallest'])}"
    )
    members = large_set_rows.union(
        eligible_small_sets.selectExpr("pid", "size", "explode(items)", "false")
    )

    bounds = PrefixBounds(threshold)
    joined_entries = self_join_on_keys(
        _select_prefix_rows(members, bounds, sizes["largest"]),
        ["item"],
        active=bounds.active,
    )
    large_set_matches = canonicalize_pairs(
        joined_entries.filter("is_large_a OR is_large_b")
    )
    candidates, candidate_count = materialize_with_count(
        bounds.candidates(large_set_matches)
    )
    members_a, members_b = (
        with_side_suffix(members.drop("is_large"), side, ["item"]) for side in "ab"
    )
    scored = (
        probe_join(candidates, members_a, ["set_a"], candidate_count)
        .join(members_b, ["set_b", "item"])
        .groupBy("set_a", "set_b", expr("size_a + size_b AS sizes"))
        .count()
        .selectExpr(
            "set_a AS pid_a",
            "set_b AS pid_b",
            "count AS shared",
            "count / (sizes - count) AS jaccard",
        )
    )
    return filter_by_threshold(scored, threshold)


def find_pairs_from_track_adds(
    track_adds: DataFrame, threshold: float = THRESHOLD, min_entries: int = MIN_ENTRIES
) -> DataFrame:
    """Return all similar pairs among playlists with at least `min_entries` track-add events."""
    rows = materialize(
        clean_track_adds(track_adds).selectExpr("pid", "track_uri AS item")
    )
    return find_exact_pairs_from_rows(rows, threshold, min_entries)


def find_similar_tracks(
    playlists: DataFrame,
    threshold: float = LOOSE_THRESHOLD,
    min_playlists: int = MIN_ENTRIES,
) -> DataFrame:
    """Transpose the corpus and return pairs of tracks that appear in similar sets of playlists."""
    track_playlists = playlists.select(explode(item_set("tracks")), "pid").toDF(
        "pid", "item"
    )
    pairs = find_exact_pairs_from_rows(track_playlists, threshold, min_playlists)
    return pairs.toDF("track_a", "track_b", "shared_playlists", "jaccard")

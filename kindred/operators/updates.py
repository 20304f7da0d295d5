"""Process a change feed of full playlist versions, which may arrive late, out of order or more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.operators.distinct_sets import DistinctSets, eligible, expand_to_playlists
from kindred.operators.exact_join import find_exact_set_matches
from kindred.plans.joins import join_both_sides, split_by_keys
from kindred.settings import MIN_ENTRIES, THRESHOLD


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per pid by `modified_at`, breaking ties on `update_id`. Supports streaming input."""
    value_columns = ", ".join(name for name in updates.columns if name != "pid")
    latest = expr(
        f"max_by(struct({value_columns}), struct(modified_at, update_id)) AS latest"
    )
    return updates.groupBy("pid").agg(latest).select("pid", "latest.*")


def get_new_playlists(playlists: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each playlist inserted by the feed, unless that version is a delete."""
    return (
        get_latest_updates(updates)
        .filter("NOT deleted")
        .join(playlists.select("pid"), "pid", "left_anti")
    )


def compute_pair_changes(
    old_pairs: DataFrame,
    playlists: DataFrame,
    latest_updates: DataFrame,
    threshold: float = THRESHOLD,
    min_entries: int = MIN_ENTRIES,
) -> DataFrame:
    """Compute how `latest_updates` change the similar pairs of `playlists`, searching only for changed playlists.

    Returns one row per `added`, `removed` or `rescored` pair, with its `old_jaccard` and `new_jaccard`.
    """
    maybe_changed, unmatched = split_by_keys(
        playlists.select("pid", "tracks"), latest_updates.select("pid")
    )
    unchanged = unmatched.union(
        maybe_changed.join(latest_updates.select("pid"), "pid", "left_anti")
    )
    updated = unchanged.union(
        latest_updates.filter("NOT deleted").select("pid", "tracks")
    )
    corpus = DistinctSets.of(eligible(updated, min_entries))
    changed = corpus.restricted_to(latest_updates)
    matches = find_exact_set_matches(changed, corpus, threshold).select(
        "set_a", "set_b", "jaccard"
    )
    pairs_after = (
        expand_to_playlists(matches, a=changed, b=corpus)
        .filter("pid_a != pid_b")
        .selectExpr(
            "least(pid_a, pid_b)", "greatest(pid_a, pid_b)", "double(null)", "jaccard"
        )
    )
    pairs_before = (
        join_both_sides(
            old_pairs,
            latest_updates.selectExpr("pid", "true AS touched"),
            "pid",
            "left",
        )
        .filter("touched_a OR touched_b")
        .selectExpr("pid_a", "pid_b", "jaccard AS old", "double(null) AS new")
    )
    change_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'rescored' END AS change"
    return (
        pairs_before.union(pairs_after)
        .groupBy("pid_a", "pid_b")
        .agg(expr("max(old) AS old"), expr("max(new) AS new"))
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "pid_a", "pid_b", change_sql, "old AS old_jaccard", "new AS new_jaccard"
        )
    )

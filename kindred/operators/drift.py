"""Index recall drift as a change feed updates the corpus.

Instead of rebuilding a corpus snapshot for each day, all playlist versions are joined once, and a
similar pair is counted on the days when the validity intervals of its two versions overlap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from kindred.functions.minhash import has_band_collision
from kindred.functions.sets import safe_divide
from kindred.operators.distinct_sets import (
    DistinctSets,
    symmetrize_pairs,
    eligible,
    with_set_contents,
)
from kindred.operators.exact_join import find_exact_set_pairs
from kindred.operators.lsh_join import signatures
from kindred.plans.joins import probe_join, split_by_keys, with_side_suffix
from kindred.plans.scratch import materialize, materialize_with_count
from kindred.settings import DEFAULT_BANDING, THRESHOLD, Banding

# Days are UTC days since the Unix epoch. This sentinel marks an unbounded interval end (or start, if negated).
_MAX_DAY = 10**9
_RECEIVED_DAY_SQL = "floor(unix_seconds(received_at) / 86400)"

_COUNT_COLUMNS = ("eligible", "true_hits", "found_current", "found_frozen")


def build_daily_versions(playlists: DataFrame, updates: DataFrame) -> DataFrame:
    """Return end-of-day playlist versions (`pid`, `tracks`), each valid for the days in [`since`, `until`)."""
    order_key_sql = "struct(modified_at, update_id)"
    daily_updates = updates.groupBy("pid", expr(f"{_RECEIVED_DAY_SQL} AS since")).agg(
        expr(f"max_by(if(deleted, null, tracks), {order_key_sql}) AS tracks"),
        expr(f"max({order_key_sql}) AS stamp"),
    )
    pid_window = Window.partitionBy("pid").orderBy("since")
    effective_updates = daily_updates.withColumn(
        "newest", F.max("stamp").over(pid_window)
    ).filter("stamp = newest")
    # A pid that occurs only once has a single open-ended version, so its tracks need no shuffle.
    repeated_pids = (
        playlists.select("pid")
        .union(updates.select("pid"))
        .groupBy("pid")
        .count()
        .filter("count > 1")
    )
    initial_versions = playlists.selectExpr("pid", "tracks", f"{-_MAX_DAY} AS since")
    changed, unchanged = split_by_keys(initial_versions, repeated_pids.select("pid"))
    versions = effective_updates.select("pid", "tracks", "since").union(changed)
    versions = versions.withColumn(
        "until", lead("since", default=_MAX_DAY).over(pid_window)
    )
    return versions.union(unchanged.withColumn("until", lit(_MAX_DAY)))


def _find_hit_intervals(
    corpus: DistinctSets, versions: DataFrame, threshold: float, banding: Banding
) -> DataFrame:
    """Return hit counts and validity intervals for directed similar pairs. Equivalent versions are counted, not expanded."""
    pairs = symmetrize_pairs(find_exact_set_pairs(corpus, threshold), ["set"]).union(
        corpus.self_pairs
    )
    hit_counts = materialize(
        versions.groupBy("set_id", "since", "until", "frozen").count()
    )
    query_counts = hit_counts.groupBy("set_id", "since", "until").agg(
        F.sum("count").alias("count")
    )
    for side, intervals in (("a", query_counts), ("b", hit_counts)):
        pairs, pair_count = materialize_with_count(pairs)
        pairs = probe_join(
            pairs, with_side_suffix(intervals, side), [f"set_{side}"], pair_count
        )
    # Exclude each query's match with itself.
    same_group_sql = "set_a = set_b AND since_a = since_b AND until_a = until_b"
    intervals = pairs.selectExpr(
        "set_a",
        "set_b",
        "frozen_b",
        "greatest(since_a, since_b) AS since",
        "least(until_a, until_b) AS until",
        f"(count_a - int({same_group_sql})) * count_b AS true_hits",
    )
    found_columns = {
        name: when(
            has_band_collision("signature_a", indexed_signature, banding),
            col("true_hits"),
        )
        for name, indexed_signature in (
            ("found_current", "signature_b"),
            ("found_frozen", "frozen_b"),
        )
    }
    with_signatures = with_set_contents(
        intervals.filter("since < until"), corpus, corpus
    )
    return with_signatures.withColumns(found_columns).select(
        "since", "until", "true_hits", *found_columns
    )


def recall_by_day(
    playlists: DataFrame,
    updates: DataFrame,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Compute end-of-day search recall over all `eligible` playlists for each UTC `day` that received updates.

    `found_current` counts the `true_hits` found by an up-to-date index, and `found_frozen` those found by a
    static index built from `playlists`. `recall_current` and `recall_frozen` divide these by `true_hits`.
    """
    versions = eligible(build_daily_versions(playlists, updates)).withColumn(
        "version", monotonically_increasing_id()
    )
    versions = materialize(versions)
    corpus = DistinctSets.of(
        versions.selectExpr("version AS pid", "tracks"), banding.num_hashes
    )
    frozen_signatures = signatures(playlists, banding.num_hashes).toDF("pid", "frozen")
    enriched_versions = versions.join(
        corpus.members.selectExpr("pid AS version", "set_id"), "version"
    ).join(frozen_signatures, "pid", "left")

    intervals = versions.selectExpr("since", "until", "1L AS eligible")
    intervals = intervals.unionByName(
        _find_hit_intervals(corpus, enriched_versions, threshold, banding),
        allowMissingColumns=True,
    )
    deltas = intervals.selectExpr(
        *_COUNT_COLUMNS, "stack(2, since, 1, until, -1) AS (day, sign)"
    )
    deltas = deltas.unionByName(
        updates.selectExpr(f"{_RECEIVED_DAY_SQL} AS day"), allowMissingColumns=True
    )
    daily_deltas = deltas.groupBy("day").agg(
        *(expr(f"coalesce(sum(sign * {name}), 0) AS {name}") for name in _COUNT_COLUMNS)
    )
    # The unpartitioned window for the running totals processes only one row per day.
    running_totals = daily_deltas.selectExpr(
        "day",
        *(f"sum({name}) OVER (ORDER BY day) AS {name}" for name in _COUNT_COLUMNS),
    )
    recall_columns = {
        f"recall_{index_type}": safe_divide(f"found_{index_type}", "true_hits")
        for index_type in ("current", "frozen")
    }
    return running_totals.filter(f"abs(day) < {_MAX_DAY}").withColumns(
        {"day": expr("date_from_unix_date(int(day))"), **recall_columns}
    )

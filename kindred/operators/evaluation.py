"""Accuracy metrics and parameter tuning reports for the LSH index.

Whether a known pair collides can be determined from its two signatures, so only the reports that count
candidates run the band join. Counts use weighted set pairs instead of expanding them to playlist pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from kindred.functions.minhash import (
    agreeing,
    has_band_collision,
    collision_probability,
)
from kindred.functions.sets import safe_divide
from kindred.operators.collisions import count_collisions
from kindred.operators.distinct_sets import DistinctSets, canonicalize_pairs, verify
from kindred.operators.exact_join import find_exact_set_matches, find_exact_set_pairs
from kindred.operators.lsh_join import LshBlocking, find_lsh_set_pairs
from kindred.operators.search import probe_index
from kindred.plans.joins import broadcast_or_salted_join, join_both_sides
from kindred.settings import (
    DEFAULT_BANDING,
    MIN_ENTRIES,
    NUM_HASHES,
    THRESHOLD,
    Banding,
)

_SCORE_BIN_SQL = "int(10 * shared div combined) AS tenth"


def _count_pairs_where(condition: str, alias: str) -> Column:
    """Count the playlist pairs represented by the weighted set pairs that satisfy `condition`."""
    return expr(f"coalesce(sum(pairs) FILTER (WHERE {condition}), 0) AS {alias}")


def _unpivot_totals(totals: DataFrame, row_exprs: Sequence[str]) -> DataFrame:
    """Unpivot a single row of totals into one report row per SQL select list in `row_exprs`."""
    return totals.selectExpr(
        f"inline(array({', '.join(f'struct({row_expr})' for row_expr in row_exprs)}))"
    )


def banding_columns(banding: Banding) -> list[str]:
    """Return SQL expressions for the columns that identify a banding in reports."""
    return [
        f"{banding.bands} AS bands",
        f"{banding.rows} AS rows_per_band",
        f"{banding.s_star!r}D AS s_star",
    ]


def classify_pairs(predicted_pairs: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """Label each distinct pair with an `outcome`: in both inputs (tp), predicted only (fp) or ground truth only (fn)."""
    all_pairs = predicted_pairs.selectExpr("pid_a", "pid_b", "true AS is_found").union(
        true_pairs.selectExpr("pid_a", "pid_b", "false")
    )
    outcome_sql = "CASE WHEN every(is_found) THEN 'fp' WHEN any(is_found) THEN 'tp' ELSE 'fn' END AS outcome"
    return all_pairs.groupBy("pid_a", "pid_b").agg(expr(outcome_sql))


def compute_pair_metrics(
    predicted_pairs: DataFrame, true_pairs: DataFrame
) -> DataFrame:
    """Return one row with `tp`, `fp`, `fn`, `precision`, `recall` and `f1`. Ratios with a zero denominator are 0."""
    counts = (
        expr(f"count_if(outcome = '{name}') AS {name}") for name in ("tp", "fp", "fn")
    )
    return (
        classify_pairs(predicted_pairs, true_pairs)
        .agg(*counts)
        .withColumns(
            {
                "precision": safe_divide("tp", expr("tp + fp")),
                "recall": safe_divide("tp", expr("tp + fn")),
            }
        )
        .withColumn(
            "f1",
            safe_divide(expr("2 * precision * recall"), expr("precision + recall")),
        )
    )


def compute_index_recall(
    corpus: DistinctSets,
    index: DataFrame,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Query a possibly stale index with the whole corpus and return one row with `candidates`, `tp`, `fn` and `recall`.

    A pair is a candidate if either playlist retrieves the other. The index may return only some of a set's duplicates.
    """
    index_matches = (
        probe_index(corpus, index, banding)
        .selectExpr("set_a", "pid_b AS pid")
        .distinct()
    )
    set_lookup = corpus.members.filter("size > 0").selectExpr(
        "pid", "set_id AS set_b", "set_id AS found"
    )
    found_pairs = canonicalize_pairs(
        broadcast_or_salted_join(
            index_matches, set_lookup, corpus.list_count, "pid", "set_a"
        )
    ).groupBy("set_a", "set_b")
    found_pairs = found_pairs.agg(
        *(expr(f"count_if(found = set_{side}) AS found_{side}") for side in "ab")
    )
    missed_a_sql = "(copies_a - found_a)"
    missed_b_sql = "(copies_b - found_b)"
    missed_pairs_sql = f"if(set_a = set_b, {missed_a_sql} * ({missed_a_sql} - 1) div 2, {missed_a_sql} * {missed_b_sql})"
    candidates = corpus.weigh(
        verify(found_pairs, corpus, corpus, threshold=0)
    ).selectExpr(
        f"pairs - {missed_pairs_sql} AS pairs",
        f"jaccard >= {float(threshold)!r}D AS similar",
    )
    true_pairs = corpus.weigh(find_exact_set_pairs(corpus, threshold)).selectExpr(
        "pairs", "boolean(null)"
    )
    conditions = {
        "candidates": "similar IS NOT NULL",
        "tp": "similar",
        "true_pairs": "similar IS NULL",
    }
    totals = candidates.union(true_pairs).agg(
        *(_count_pairs_where(condition, name) for name, condition in conditions.items())
    )
    return totals.select(
        "candidates",
        "tp",
        expr("true_pairs - tp AS fn"),
        safe_divide("tp", "true_pairs").alias("recall"),
    )


def find_missed_pairs(
    playlists: DataFrame,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Return similar pairs that do not collide, with `jaccard` and the number of matching signature values (`agreeing`)."""
    corpus = DistinctSets.of(playlists, banding.num_hashes)
    missed_pairs = find_exact_set_pairs(corpus, threshold).filter(
        ~has_band_collision("signature_a", "signature_b", banding)
    )
    missed_pairs = missed_pairs.withColumn(
        "agreeing", agreeing("signature_a", "signature_b")
    )
    return corpus.playlist_pairs(missed_pairs, "jaccard", "agreeing")


def score_histogram(playlists: DataFrame, min_bin: int = 3) -> DataFrame:
    """Count `pairs` per score bin of width 0.1 (`tenth`); `pairs_at_least` also includes all higher bins.

    Pairs below `min_bin` are reported in bin 0 and counted by subtracting from the total.
    """
    corpus = DistinctSets.of(playlists)
    score_bins = range(min_bin, 11)
    pairs = corpus.weigh(find_exact_set_pairs(corpus, min_bin / 10)).selectExpr(
        _SCORE_BIN_SQL, "pairs"
    )
    totals = pairs.agg(
        *(
            _count_pairs_where(f"tenth >= {score_bin}", f"from_{score_bin}")
            for score_bin in [*score_bins, 11]
        )
    )
    totals = totals.selectExpr(
        "*", f"{corpus.list_count * (corpus.list_count - 1) // 2}L AS from_0"
    )
    row_template = (
        "{0} AS tenth, from_{0} - from_{1} AS pairs, from_{0} AS pairs_at_least"
    )
    return _unpivot_totals(
        totals,
        [
            row_template.format(*bounds)
            for bounds in zip([0, *score_bins], [*score_bins, 11])
        ],
    )


def recall_by_score(
    playlists: DataFrame, min_bin: int = 3, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Compare observed and theoretical recall (collision rate) per score bin (`tenth`)."""
    corpus = DistinctSets.of(playlists, banding.num_hashes)
    pairs = corpus.weigh(find_exact_set_pairs(corpus, min_bin / 10)).withColumns(
        {
            "collides": has_band_collision("signature_a", "signature_b", banding),
            "chance": collision_probability("jaccard", banding),
        }
    )
    totals = pairs.groupBy(expr(_SCORE_BIN_SQL)).agg(
        _count_pairs_where("collides", "colliding"),
        expr("sum(pairs * chance) AS expected"),
        expr("sum(pairs) AS pairs"),
    )
    return totals.selectExpr(
        "tenth",
        "pairs",
        "colliding",
        "colliding / pairs AS recall",
        "expected / pairs AS expected_recall",
    )


def recall_by_threshold(
    playlists: DataFrame,
    thresholds: Sequence[float],
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Compute `tp`, `fn`, `recall` and `f1` of the verified LSH pairs per `threshold`, using one similarity join."""
    corpus = DistinctSets.of(playlists, banding.num_hashes)
    pairs = corpus.weigh(find_exact_set_pairs(corpus, min(thresholds)))
    agg_exprs, row_exprs = [], []
    for i, threshold_sql in enumerate(
        f"{float(threshold)!r}D" for threshold in thresholds
    ):
        agg_exprs.append(
            _count_pairs_where(f"jaccard >= {threshold_sql} AND found", f"tp_{i}")
        )
        agg_exprs.append(
            _count_pairs_where(f"jaccard >= {threshold_sql} AND NOT found", f"fn_{i}")
        )
        row_exprs.append(f"{threshold_sql} AS threshold, tp_{i} AS tp, fn_{i} AS fn")
    totals = pairs.withColumn(
        "found", has_band_collision("signature_a", "signature_b", banding)
    ).agg(*agg_exprs)
    metric_columns = {
        "recall": safe_divide("tp", expr("tp + fn")),
        "f1": safe_divide("tp", expr("tp + fn / 2")),
    }
    return _unpivot_totals(totals, row_exprs).withColumns(metric_columns)


def compare_bandings(
    playlists: DataFrame, bandings: Sequence[Banding], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute `candidates`, `tp`, `fn`, `precision` and `recall` per banding; `banding_id` is its index in `bandings`.

    Precision is measured on the candidates, before verification. Signatures and joins are computed
    once and shared by all bandings.
    """
    corpus = DistinctSets.of(playlists, max(banding.num_hashes for banding in bandings))
    collision_flags = array(
        *(
            has_band_collision("signature_a", "signature_b", banding)
            for banding in bandings
        )
    )
    true_pairs = find_exact_set_pairs(corpus, threshold).select(
        "set_a", "set_b", posexplode(collision_flags).alias("id", "found")
    )
    candidate_counts = count_collisions(corpus, bandings).selectExpr(
        "banding_id", "boolean(null)", "pairs"
    )
    conditions = {"candidates": "found IS NULL", "tp": "found", "fn": "NOT found"}
    totals = (
        corpus.weigh(true_pairs)
        .select("id", "found", "pairs")
        .union(candidate_counts)
        .agg(
            *(
                _count_pairs_where(f"id = {i} AND {conditions[name]}", f"{name}_{i}")
                for i in range(len(bandings))
                for name in conditions
            )
        )
    )
    row_exprs = [
        ", ".join(
            [
                f"{i} AS banding_id",
                *banding_columns(banding),
                *(f"{name}_{i} AS {name}" for name in conditions),
            ]
        )
        for i, banding in enumerate(bandings)
    ]
    metric_columns = {
        "precision": safe_divide("tp", "candidates"),
        "recall": safe_divide("tp", expr("tp + fn")),
    }
    return _unpivot_totals(totals, row_exprs).withColumns(metric_columns)


def measure_size_filter_effect(
    playlists: DataFrame,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
    min_entries: int = MIN_ENTRIES,
) -> DataFrame:
    """Compare precision without and with the size filter, against ground truth that always applies the filter."""
    corpus = DistinctSets.of(playlists, banding.num_hashes)
    is_eligible_sql = f"length >= {min_entries}"
    eligible_counts = corpus.members.groupBy("set_id").agg(
        expr(f"count_if({is_eligible_sql}) AS long")
    )
    found_pairs = join_both_sides(
        corpus.weigh(find_lsh_set_pairs(corpus, threshold, banding)),
        eligible_counts,
        "set_id",
    )
    eligible_pairs_sql = (
        "if(set_a = set_b, long_a * (long_a - 1) div 2, long_a * long_b)"
    )
    totals = found_pairs.agg(
        expr(f"coalesce(sum({eligible_pairs_sql}), 0) AS tp"),
        _count_pairs_where("true", "found"),
    )
    row_exprs = [
        f"0 AS min_entries, {corpus.list_count}L AS playlists, tp, found - tp AS fp",
        f"{min_entries} AS min_entries, {corpus.lists.filter(is_eligible_sql).count()}L AS playlists, tp, 0L AS fp",
    ]
    return _unpivot_totals(totals, row_exprs).withColumn(
        "precision", safe_divide("tp", expr("tp + fp"))
    )


def measure_minhash_errors(
    playlists: DataFrame, signature_lengths: Sequence[int], threshold: float = THRESHOLD
) -> DataFrame:
    """Measure the error of MinHash estimates against exact Jaccard for similar pairs, per signature length."""
    corpus = DistinctSets.of(playlists, max(signature_lengths))
    pairs = corpus.weigh(find_exact_set_pairs(corpus, threshold))
    agg_exprs = [_count_pairs_where("true", "all_pairs")]
    row_exprs = []
    for length in signature_lengths:
        estimate = (
            agreeing(
                F.slice("signature_a", 1, length), F.slice("signature_b", 1, length)
            )
            / length
        )
        pairs = pairs.withColumn(f"error_{length}", F.abs(estimate - col("jaccard")))
        agg_exprs += [
            expr(f"sum(pairs * error_{length}) / sum(pairs) AS mean_{length}"),
            expr(f"max(error_{length}) AS max_{length}"),
            expr(
                f"sqrt(sum(pairs * pow(error_{length}, 2)) / sum(pairs)) AS rms_{length}"
            ),
        ]
        row_exprs.append(
            f"{length} AS num_hashes, all_pairs AS pairs,"
            f" mean_{length} AS mean_abs_error, max_{length} AS max_abs_error, rms_{length} AS rms_error"
        )
    return _unpivot_totals(pairs.agg(*agg_exprs), row_exprs)


def choose_banding(
    playlists: DataFrame,
    target_recall: float = 0.9,
    threshold: float = THRESHOLD,
    num_hashes: int = NUM_HASHES,
) -> DataFrame:
    """Compute `expected_recall` for every possible banding; `chosen` marks the fewest bands that meet `target_recall`."""
    corpus = DistinctSets.of(playlists)
    bandings = [
        Banding(bands, num_hashes // bands)
        for bands in range(1, num_hashes + 1)
        if num_hashes % bands == 0
    ]
    probability_columns = {
        f"chance_{i}": collision_probability("jaccard", banding)
        for i, banding in enumerate(bandings)
    }
    recalls_sql = ", ".join(
        f"coalesce(round(sum(pairs * {name}) / sum(pairs), 9), 0D)"
        for name in probability_columns
    )
    pairs = corpus.weigh(find_exact_set_pairs(corpus, threshold)).withColumns(
        probability_columns
    )
    totals = pairs.agg(expr(f"array({recalls_sql}) AS recalls")).selectExpr(
        "recalls",
        f"array_position(transform(recalls, r -> r >= {float(target_recall)!r}D), true) - 1 AS choice",
    )
    row_exprs = [
        ", ".join(
            [
                *banding_columns(banding),
                f"recalls[{i}] AS expected_recall",
                f"choice = {i} AS chosen",
            ]
        )
        for i, banding in enumerate(bandings)
    ]
    return _unpivot_totals(totals, row_exprs)


def _label_true_pairs(
    queries: DistinctSets, corpus: DistinctSets, threshold: float, banding: Banding
) -> DataFrame:
    """Return the ground truth set pairs with a `found` flag indicating a band collision."""
    is_found = has_band_collision("signature_a", "signature_b", banding).alias("found")
    return find_exact_set_matches(queries, corpus, threshold).select(
        "set_a", "set_b", is_found
    )


def _count_neighbours(
    matches: DataFrame, queries: DistinctSets, corpus: DistinctSets, **conditions: str
) -> DataFrame:
    """Count the other playlists matching each query under each named condition. Queries must belong to the corpus."""
    weighted_matches = corpus.with_copies(matches, "b").withColumnsRenamed(
        {"set_a": "set_id", "copies_b": "pairs"}
    )
    counts_by_set = weighted_matches.groupBy("set_id").agg(
        *(_count_pairs_where(conditions[name], name) for name in conditions)
    )
    # Subtract the self-match: a non-empty playlist is always similar to and collides with itself.
    return queries.per_playlist(counts_by_set).selectExpr(
        "pid", *(f"coalesce({name} - 1, 0) AS {name}" for name in conditions)
    )


def compute_sampled_recall(
    playlists: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Count `true_neighbours` and `found_neighbours` for each playlist in a deterministic, hash-based sample."""
    corpus = DistinctSets.of(playlists, banding.num_hashes)
    is_sampled_sql = f"shiftrightunsigned(xxhash64({int(seed)}, pid), 11) < {float(fraction)!r}D * pow(2, 53)"
    sample = corpus.restricted_to(corpus.lists.filter(is_sampled_sql))
    matches = _label_true_pairs(sample, corpus, threshold, banding)
    return _count_neighbours(
        matches, sample, corpus, true_neighbours="true", found_neighbours="found"
    )


def compare_searches(
    requests: DataFrame,
    playlists: DataFrame,
    threshold: float = THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Compare LSH and exact search per requested `pid`, reporting `requests`, `status`, `candidates`, `hits` and `missed`."""
    corpus = DistinctSets.of(playlists, banding.num_hashes)
    request_counts = (
        requests.filter("pid IS NOT NULL")
        .groupBy("pid")
        .agg(expr("count(*) AS requests"))
    )
    queries = corpus.restricted_to(request_counts)
    candidates = (
        LshBlocking(banding)
        .matches(queries, corpus)
        .selectExpr("set_a", "set_b", "boolean(null)")
    )
    matches = _label_true_pairs(queries, corpus, threshold, banding).union(candidates)
    neighbour_counts = _count_neighbours(
        matches,
        queries,
        corpus,
        candidates="found IS NULL",
        hits="found",
        similar="found IS NOT NULL",
    )
    return request_counts.join(neighbour_counts, "pid", "left").selectExpr(
        "pid",
        "requests",
        "CASE WHEN candidates IS NULL THEN 'unknown' WHEN candidates = 0 THEN 'no_candidates' ELSE 'ok' END AS status",
        "coalesce(candidates, 0) AS candidates",
        "coalesce(hits, 0) AS hits",
        "coalesce(similar - hits, 0) AS missed",
    )

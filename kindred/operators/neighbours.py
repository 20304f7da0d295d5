"""Approximate k-nearest-neighbour (kNN) graph construction that scales linearly with the corpus.

Each item's posting list is sorted by a subset of MinHash values, so that similar sets tend to be
adjacent, and each set is paired only with the next few in a sliding window. Every item of every set
is used, yet a cluster of near-duplicates costs no more per member than other sets. The pairs that
co-occur most often are scored. The graph is then refined by scoring neighbours of neighbours
(NN-Descent; Dong, Charikar and Li, WWW 2011).

When a target recall is given, the graph is validated against an exact search on a random sample of
sets. If it falls short, it is rebuilt with a wider search, finally falling back to a full exact search.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    lead,
    struct,
    xxhash64,
)

from kindred.operators.distinct_sets import (
    DistinctSets,
    filter_by_threshold,
    symmetrize_pairs,
    canonicalize_pairs,
)
from kindred.operators.districts import LocalityPartitionedSets, verify
from kindred.operators.nearest import closest_holders, closest_sets, nearest_sets
from kindred.plans.joins import broadcast_or_salted_join, repartition_salted
from kindred.plans.partitioning import repartition_across_tasks
from kindred.plans.ranking import top_per_group
from kindred.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from kindred.settings import LOOSE_THRESHOLD, TOP_K

log = logging.getLogger(__name__)

# Number of signature values from which each item picks eight consecutive ones as its posting list's sort key.
LINE_HASHES = 32

# Window size: the number of following sets in a sorted posting list that each set is paired with.
LINE_REACH = 2

# Number of top candidates used to choose the locality partition in which a set is scored.
GUIDES = 12

# (window size, candidates scored per neighbour) for each successive attempt to reach the target recall.
WIDTHS = ((4, 4), (16, 8), (64, 16))

# An attempt has converged once a refinement replaces at most this fraction of its edges.
CONVERGED_SHARE = 0.05

# Number of sampled sets whose exact neighbours are computed to estimate recall.
AUDITED_SETS = 400


def _find_cooccurrences(corpus: DistinctSets, reach: int) -> DataFrame:
    """Pair each set (`set_a`, `size`) with the next `reach` sets (`set_b`, `size_b`) in each of its posting lists."""
    sort_key_bytes = (
        f"shiftleft(signature[int(pmod(token + {n}, {LINE_HASHES}))] & 255L, {56 - 8 * n})"
        for n in range(8)
    )
    entries = (
        corpus.sets.selectExpr("set_id", "size", "signature", "explode(items) AS item")
        .selectExpr(
            "*",
            f"shiftright({'item' if corpus.is_hashed else 'xxhash64(item)'}, 1) AS token",
        )
        .selectExpr("set_id", "size", "token", f"{' | '.join(sort_key_bytes)} AS place")
    )
    window = Window.partitionBy("token", "piece").orderBy(
        "place", xxhash64("set_id", "token")
    )
    following = array(
        *(
            lead(struct("set_id", "size"), offset + 1).over(window)
            for offset in range(reach)
        )
    )
    return (
        repartition_salted(entries, "token", "set_id, token")
        .select(col("set_id").alias("set_a"), "size", following.alias("following"))
        .selectExpr("set_a", "size", "inline(following) AS (set_b, size_b)")
        .filter("set_b IS NOT NULL")
    )


def _score_and_materialize(
    pairs: DataFrame, partitioned_sets: LocalityPartitionedSets
) -> DataFrame:
    return materialize(verify(pairs, partitioned_sets))


def _score_initial_candidates(
    corpus: DistinctSets, reach: int, candidates_per_set: int
) -> tuple[DataFrame, LocalityPartitionedSets]:
    """Select each set's top candidates by size-normalized co-occurrence, partition the sets by them, and score them."""
    cooccurrences = canonicalize_pairs(_find_cooccurrences(corpus, reach)).selectExpr(
        "set_a", "set_b", "size + size_b AS sizes"
    )
    # Partition by `set_a` so that the task counting its pairs can prune unlikely candidates before the next shuffle.
    pair_counts = (
        repartition_across_tasks(cooccurrences, "set_a")
        .groupBy(*cooccurrences.columns)
        .count()
    )
    top_candidates = closest_sets(
        symmetrize_pairs(pair_counts, ["set"], "count / sizes AS jaccard"),
        candidates_per_set,
    )
    top_candidates = materialize(top_candidates.drop("jaccard"))
    partitioned_sets = LocalityPartitionedSets(
        corpus, top_candidates.filter(f"rank <= {GUIDES}")
    )
    return (
        _score_and_materialize(
            canonicalize_pairs(top_candidates).select("set_a", "set_b").distinct(),
            partitioned_sets,
        ),
        partitioned_sets,
    )


def _build_edges(scored_pairs: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Return edges in both directions for the pairs that overlap and reach the threshold."""
    return symmetrize_pairs(
        filter_by_threshold(scored_pairs.filter("jaccard > 0"), threshold),
        ["set"],
        "jaccard",
    )


def _find_two_hop_candidates(
    graph: DataFrame, edge_count: int, scored_pairs: DataFrame
) -> DataFrame:
    """Pair each set with its neighbours' neighbours, excluding pairs that have already been scored."""
    edges = graph.select("set_a", "set_b")
    two_hop_paths = broadcast_or_salted_join(
        edges.toDF("set_a", "via"),
        edges.toDF("via", "set_b"),
        edge_count,
        "via",
        "set_a",
    )
    candidates = canonicalize_pairs(two_hop_paths.filter("set_a != set_b")).select(
        "set_a", "set_b"
    )
    return candidates.subtract(scored_pairs.select("set_a", "set_b"))


def build_knn_graph(
    corpus: DistinctSets, k: int, threshold: float = 0.0, num_refinements: int = 2
) -> DataFrame:
    """Link each set (`set_a`) to its approximate `k` nearest neighbours (`set_b`), with `jaccard` and `rank`.

    Neighbours must reach the threshold. The corpus must have signatures of at least `LINE_HASHES` values.
    """
    scored_pairs, partitioned_sets = _score_initial_candidates(
        corpus, LINE_REACH, 2 * k
    )
    for _ in range(num_refinements):
        graph, edge_count = materialize_with_count(
            closest_sets(_build_edges(scored_pairs, threshold), k)
        )
        scored_pairs = scored_pairs.union(
            _score_and_materialize(
                _find_two_hop_candidates(graph, edge_count, scored_pairs),
                partitioned_sets,
            )
        )
    return closest_sets(_build_edges(scored_pairs, threshold), k)


def _build_converged_graph(
    corpus: DistinctSets, k: int, reach: int, candidates_per_neighbour: int
) -> DataFrame:
    """Build a graph like `build_knn_graph`, refining until convergence. Edges only improve, so this terminates."""
    scored_pairs, partitioned_sets = _score_initial_candidates(
        corpus, reach, candidates_per_neighbour * k
    )
    graph, edge_count = materialize_with_count(
        closest_sets(_build_edges(scored_pairs), k)
    )
    replaced_count = edge_count
    while replaced_count > CONVERGED_SHARE * edge_count:
        new_pairs = _score_and_materialize(
            _find_two_hop_candidates(graph, edge_count, scored_pairs), partitioned_sets
        )
        current_edges = graph.selectExpr("set_a", "set_b", "jaccard", "false AS is_new")
        candidate_edges = current_edges.union(
            _build_edges(new_pairs).selectExpr("*", "true")
        )
        top_edges = top_per_group(
            candidate_edges, ["set_a"], [desc("jaccard"), "set_b"], k
        )
        graph, metrics = materialize_with_metrics(
            top_edges, links="count(*)", replaced="count_if(is_new)"
        )
        scored_pairs = scored_pairs.union(new_pairs)
        edge_count = metrics["links"]
        replaced_count = metrics["replaced"]
    return graph.select("set_a", "set_b", "jaccard")


def _build_exact_graph(
    queries: DistinctSets, corpus: DistinctSets, k: int
) -> DataFrame:
    # Request k + 1 neighbours because every set is its own nearest neighbour.
    return nearest_sets(queries, corpus, k + 1).filter("set_a != set_b").drop("rank")


def estimate_recall_lower_bound(graph: DataFrame, truth: DataFrame) -> float:
    """Return the graph's mean recall on the small ground-truth sample `truth`, minus two standard errors.

    An edge that ties with a set's last true neighbour counts as a hit. Recall is 1 if `truth` is empty.
    """
    truth_stats = truth.groupBy("set_a").agg(
        expr("min(jaccard) AS floor"), expr("count(*) AS wanted")
    )
    hit_counts = (
        graph.join(broadcast(truth_stats), "set_a")
        .filter("jaccard >= floor")
        .groupBy("set_a")
        .count()
    )
    recalls = truth_stats.join(hit_counts, "set_a", "left").selectExpr(
        "coalesce(count, 0) / wanted AS recall"
    )
    margin_sql = "coalesce(2 * stddev(recall) / sqrt(count(*)), 0)"
    return recalls.selectExpr(
        f"if(count(*) = 0, 1D, avg(recall) - {margin_sql})"
    ).first()[0]


def build_audited_knn_graph(corpus: DistinctSets, k: int, recall: float) -> DataFrame:
    """Build a kNN graph (`set_a`, `set_b`, `jaccard`) that meets the target `recall`.

    Recall is measured on `AUDITED_SETS` random sets and logged. Exact search is used if the target is 1,
    the sample would cover all sets anyway, or no attempt in `WIDTHS` meets the target. A set that overlaps fewer
    than `k` others has fewer edges. The corpus must have signatures of at least `LINE_HASHES` values.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"the recall must be in (0, 1], not {recall}")
    hashed_corpus = corpus.hashed
    if recall < 1 and corpus.list_count > AUDITED_SETS:
        sample_ids = (
            corpus.sets.selectExpr("set_id AS pid")
            .orderBy(xxhash64("pid"), "pid")
            .limit(AUDITED_SETS)
        )
        truth = materialize(
            _build_exact_graph(
                hashed_corpus.restricted_to(sample_ids), hashed_corpus, k
            )
        )
        for reach, candidates_per_neighbour in WIDTHS:
            graph = _build_converged_graph(corpus, k, reach, candidates_per_neighbour)
            recall_lower_bound = estimate_recall_lower_bound(graph, truth)
            log.info(
                "the neighbour graph of reach %d has a recall of at least %.3f",
                reach,
                recall_lower_bound,
            )
            if recall_lower_bound >= recall:
                return graph
    return _build_exact_graph(hashed_corpus, hashed_corpus, k)


def neighbours(
    playlists: DataFrame, threshold: float = LOOSE_THRESHOLD, k: int = TOP_K
) -> DataFrame:
    """Return each playlist's approximate `k` nearest neighbours that reach the threshold.

    The output columns are `pid`, `neighbour_pid`, `jaccard` and `rank`. A few true neighbours may be
    missed, but never an exact duplicate, and every score is computed on the full sets.
    """
    corpus = DistinctSets.of(playlists, LINE_HASHES, hashed=True)
    edges = (
        build_knn_graph(corpus, k, threshold)
        .drop("rank")
        .union(corpus.self_pairs.selectExpr("*", "1D"))
    )
    return top_per_group(
        closest_holders(edges, corpus, corpus, k),
        ["pid"],
        [desc("jaccard"), "neighbour_pid"],
        k,
    )

"""Tests comparing the operators with brute-force results on handcrafted and random sets."""

import math
import random

import pytest
from kindred.operators import long_tables, neighbours
from kindred.operators.components import connected_components
from kindred.operators.distinct_sets import DistinctSets, eligible
from kindred.operators.evaluation import compute_pair_metrics
from kindred.operators.exact_join import (
    PrefixBounds,
    PrefixFilterBlocking,
    find_exact_set_pairs,
)
from kindred.queries.index_sql import INDEX_SHARED_BUCKETS
from kindred.sources.tables import read_table
from tests.support.brute_force import as_set, components
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def random_sets():
    """Generate sets with widely varying sizes and skewed item frequencies, including near-duplicates."""
    rng = random.Random(1)
    track_lists = [
        [
            str(int(rng.paretovariate(0.25)))
            for _ in range(rng.choice([0, 1, 3, 10, 60, 900]))
        ]
        for _ in range(90)
    ]
    track_lists += [
        [item for item in rng.choice(track_lists) if rng.random() < 0.8]
        for _ in range(60)
    ]
    return {pid: as_set(tracks) for pid, tracks in enumerate(track_lists)}


def test_duplicate_sets_are_compared_once_and_weighted_by_count(spark):
    corpus = DistinctSets.of(
        spark.range(30_000).selectExpr(
            "id AS pid", "array('a', if(id = 7, 'b', 'a')) AS tracks"
        )
    )
    weighted_pairs = corpus.weigh(find_exact_set_pairs(corpus)).select(
        "set_a", "set_b", "pairs"
    )
    assert_same_rows(weighted_pairs, [(0, 0, 29_999 * 29_998 // 2), (0, 7, 29_999)])


def test_track_in_every_playlist_generates_no_candidate_pairs(spark):
    tracks_expr = "array('hit', 'a' || id, 'b' || id, 'c' || id) AS tracks"
    corpus = DistinctSets.of(spark.range(3_000).selectExpr("id AS pid", tracks_expr))
    assert (
        PrefixFilterBlocking(corpus, 0.5)
        .entries(corpus.sets)
        .groupBy("token")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def spy_on_row_counts(monkeypatch, target, name: str, place: int = 0) -> list[int]:
    """Patch a function to record the row count of the argument at index `place` on every call."""
    counts, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        counts.append(args[place].count())
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return counts


def make_playlists_with_many_hits(spark, num_playlists: int, hits: int, alike: int):
    """Create playlists with 8 tracks drawn from `hits` common ones and 24 shared only within groups of size `alike`."""
    common_expr = (
        f"transform(sequence(1, 8), n -> 'hit' || pmod(xxhash64(id, n), {hits}))"
    )
    rare_expr = f"transform(sequence(1, 24), n -> n || ' of ' || (id div {alike}))"
    return spark.range(num_playlists).selectExpr(
        "id AS pid", f"{common_expr} || {rare_expr} AS tracks"
    )


def test_common_tracks_sort_last_when_over_broadcast_limit(spark, tight_limits):
    corpus = DistinctSets.of(
        make_playlists_with_many_hits(spark, 2000, hits=40, alike=1)
    )
    blocking = PrefixFilterBlocking(corpus, 0.5)
    assert blocking.order._copy is None
    assert (
        blocking.entries(corpus.sets)
        .groupBy("token")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_sets_over_array_limit_are_prefix_filtered(spark, monkeypatch):
    monkeypatch.setattr(long_tables, "ARRAY_ROWS", 10)
    prefix_match_counts = spy_on_row_counts(
        monkeypatch, PrefixBounds, "candidates", place=1
    )
    rows = make_playlists_with_many_hits(spark, 400, hits=20, alike=2).selectExpr(
        "pid", "explode(tracks) AS item"
    )
    assert_same_rows(
        long_tables.find_exact_pairs_from_rows(rows)["pid_a", "pid_b"],
        [(a, a + 1) for a in range(0, 400, 2)],
    )
    assert prefix_match_counts[0] <= 200 * 24


def test_neighbour_comparisons_scale_roughly_linearly_with_cluster_size(
    spark, monkeypatch
):
    comparison_counts = spy_on_row_counts(monkeypatch, neighbours, "verify")
    totals = []
    tracks_expr = "transform(sequence(1, 30), n -> if(pmod(xxhash64(id, n), 6) = 0, n || ' of ' || id, string(n)))"
    for size in (600, 1200):
        near_duplicates = spark.range(size).selectExpr(
            "id AS pid", f"{tracks_expr} AS tracks"
        )
        assert neighbours.neighbours(near_duplicates).count() == 10 * size
        totals.append(sum(comparison_counts))
        comparison_counts.clear()
    assert totals[1] < 2.4 * totals[0]
    assert totals[1] < math.comb(1200, 2) / 5


@pytest.mark.parametrize("task_edges", [10**6, 150])
def test_connected_components_handles_long_chains(spark, monkeypatch, task_edges):
    monkeypatch.setattr("kindred.operators.components.TASK_EDGES", task_edges)
    nodes = random.Random(2).sample(range(-1000, 1000), 2000)
    edges = [
        edge for i, edge in enumerate(zip(nodes, nodes[1:])) if i not in (0, 2, 900)
    ] + [(nodes[0],) * 2]
    labels = dict(
        collect_rows(
            connected_components(
                spark.createDataFrame(sorted(edges), "set_a long, set_b long")
            )
        )
    )
    expected = {
        node: min(component)
        for component in components(nodes, edges)
        for node in component
    }
    assert {node: labels.get(node, node) for node in nodes} == expected


@pytest.mark.parametrize(
    ("found", "truth", "expected"),
    [
        (range(45), range(94), (45, 0, 49, 1.0, 45 / 94, 90 / 139)),
        ([0, 1, 1, 9], range(4), (2, 1, 2, 2 / 3, 1 / 2, 4 / 7)),
        ([], [], (0, 0, 0, 0.0, 0.0, 0.0)),
    ],
)
def test_pair_metrics(spark, found, truth, expected):
    found, truth = (
        spark.createDataFrame([(0, b) for b in ids], "pid_a long, pid_b long")
        for ids in (found, truth)
    )
    assert_same_rows(compute_pair_metrics(found, truth), [expected])

"""Tests for counting colliding pairs in hot LSH buckets without materializing the pairs."""

import random
from itertools import combinations

import pytest

from kindred.operators.collisions import count_collisions
from kindred.operators.distinct_sets import DistinctSets
from kindred.operators.evaluation import compare_bandings
from kindred.settings import Banding
from tests.support.compare import assert_same_rows
from tests.traffic.tables import make_stored_playlists


def count_colliding_pairs(signatures: list[list[int]], banding: Banding) -> int:
    bands = [
        slice(i, i + banding.rows)
        for i in range(banding.first_seed, banding.num_hashes, banding.rows)
    ]
    return sum(
        any(left[band] == right[band] for band in bands)
        for left, right in combinations(signatures, 2)
    )


@pytest.mark.parametrize(
    "bandings",
    [
        [Banding(16, 8), Banding(64, 2), Banding(32, 4), Banding(1, 2, 126)],
        [Banding(20, 3, 1), Banding(9, 6, 4)],
    ],
    ids=["a full mask", "shifted bands"],
)
def test_pair_is_counted_once_across_shared_buckets(spark, monkeypatch, bandings):
    monkeypatch.setattr("kindred.plans.joins.BLOCK_ROWS", 10)
    monkeypatch.setattr("kindred.operators.collisions.CROWD_SETS", 10)
    rng = random.Random(1)
    signatures = [
        [-1 if rng.random() < n / 110 else rng.randint(-4, 4) for _ in range(128)]
        for n in range(60)
    ]
    signatures += [*signatures[-3:], signatures[0], [9, *signatures[-1][1:]]]
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "pid long, signature array<int>"
    )
    totals = (
        count_collisions(DistinctSets.of_signatures(signatures_df), bandings)
        .groupBy("banding_id")
        .sum("pairs")
    )
    assert_same_rows(
        totals,
        [
            (n, count_colliding_pairs(signatures, banding))
            for n, banding in enumerate(bandings)
        ],
    )


def test_pairs_colliding_on_popular_track_are_not_shuffled(spark, shuffled):
    playlists = make_stored_playlists(
        spark, 4_000, 4, "if(n = 1, 'hit', id || ' ' || n)"
    )
    shuffled()
    [report] = compare_bandings(playlists, [Banding(8, 1)]).collect()
    assert report.candidates > 2_000_000 and report.tp == report.fn == 0
    assert shuffled() < report.candidates

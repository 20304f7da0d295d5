"""Tests for similarity scores and shuffle volume when verifying pairs of locality-partitioned sets."""

from itertools import combinations

import pytest

from kindred.operators.distinct_sets import DistinctSets
from kindred.operators.districts import CELL_ITEMS, LocalityPartitionedSets, verify
from tests.support.brute_force import jaccard
from tests.support.compare import assert_same_rows
from tests.traffic.tables import make_stored_playlists


@pytest.mark.parametrize(
    ("cell_items", "most_trips"),
    [(CELL_ITEMS, 4), (300_000, 10)],
    ids=["one cell", "tiles"],
)
def test_sets_are_not_shuffled_once_per_pair(
    spark, shuffled, monkeypatch, cell_items, most_trips
):
    monkeypatch.setattr("kindred.operators.districts.CELL_ITEMS", cell_items)
    playlists = make_stored_playlists(spark, 60, 1_000, "pmod(xxhash64(id, n), 100000)")
    sets = {pid: set(tracks) for pid, tracks in playlists.collect()}
    pairs = spark.createDataFrame(list(combinations(sets, 2)), "set_a long, set_b long")
    scored_pairs = verify(
        pairs, LocalityPartitionedSets(DistinctSets.of(playlists), pairs)
    )
    assert_same_rows(
        scored_pairs,
        [(a, b, jaccard(sets[a], sets[b])) for a, b in combinations(sets, 2)],
    )
    assert shuffled() < most_trips * 60 * 1_000 * 8


def test_unpaired_sets_are_not_shuffled(spark, shuffled):
    corpus = DistinctSets.of(
        make_stored_playlists(spark, 300, 500, "id div 2 || ' ' || (n + id % 2)")
    )
    pairs = spark.createDataFrame([(0, 1), (1, 2)], "set_a long, set_b long")
    partitioned_sets = LocalityPartitionedSets(corpus, pairs)
    shuffled()
    assert_same_rows(verify(pairs, partitioned_sets), [(0, 1, 499 / 501), (1, 2, 0.0)])
    assert shuffled() < corpus.item_count


def test_hashed_and_plain_corpora_have_same_signatures_and_hashed_sets(spark):
    playlists = make_stored_playlists(spark, 6, 20, "id % 4 + n")
    plain, hashed = (
        DistinctSets.of(playlists, 8, hashed=hashed) for hashed in (False, True)
    )
    assert dict(hashed.lists.dtypes)["items"] == "array<bigint>"
    assert sorted(hashed.members.drop("items").collect()) == sorted(
        plain.members.drop("items").collect()
    )
    assert sorted(hashed.long_enough().hashed.lists.collect()) == sorted(
        plain.hashed.lists.collect()
    )

"""Tests for sorting set items by frequency when the frequency table is too large to broadcast."""

from kindred.operators.distinct_sets import DistinctSets
from kindred.operators.exact_join import ItemFrequencyOrder
from tests.support.compare import collect_rows
from tests.traffic.tables import make_stored_playlists


def test_sorts_most_frequent_item_last_without_shuffle(spark, shuffled, monkeypatch):
    monkeypatch.setattr("kindred.plans.joins.BROADCAST_ROWS", 100)
    corpus = DistinctSets.of(
        make_stored_playlists(
            spark, 500, 30, "if(n = 1, -1, pmod(xxhash64(id, n), 1000))"
        )
    )
    order = ItemFrequencyOrder(corpus)
    shuffled()
    actual = collect_rows(
        order.entries(corpus.sets)
        .filter("rest = 1")
        .selectExpr("token = xxhash64(md5('-1'))")
    )
    assert actual == [(True,)] * 500
    assert shuffled() == 0

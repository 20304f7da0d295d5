"""Tests for detecting hot keys in a skewed join."""

from kindred.plans.joins import _find_hot_keys


def test_finds_hot_key_without_shuffling_all_keys(spark, shuffled):
    df = spark.range(300_000).selectExpr(
        "if(id % 100 = 0, 'crowded', md5(string(id))) AS key"
    )
    assert [row.key for row in _find_hot_keys(df, "key").collect()] == ["crowded"]
    assert shuffled() < 300_000 * 5

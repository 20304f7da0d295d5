"""Tests that the skew-handling primitives match plain Spark results and spread hot keys across partitions."""

import os
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr, row_number, spark_partition_id

from kindred.operators.catalog import _join_catalog
from kindred.plans import scratch
from kindred.plans.joins import (
    lookup_join,
    self_join_on_keys,
    probe_join,
    salted_join,
    prefilter_by_keys,
    with_group_totals,
)
from kindred.plans.ranking import rank_within_group, top_rows, values_at_ranks
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return 300 rows, a third of which have key 0."""
    return spark.range(300).selectExpr(
        "id AS set_id", "if(id % 3 = 0, 0, id div 4) AS key"
    )


def get_largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition, with AQE partition coalescing disabled."""
    df.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = [
            count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
        ]
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return max(counts) / sum(counts)


def test_self_join_emits_each_pair_once_and_distributes_hot_key(skewed, tight_limits):
    pairs = self_join_on_keys(skewed, ["key"])
    expected = [
        (key_a, a, b)
        for (a, key_a), (b, key_b) in combinations(collect_rows(skewed), 2)
        if key_a == key_b
    ]
    assert_same_rows(pairs, expected)
    assert get_largest_partition_share(pairs) < 0.5


def test_self_join_skips_pairs_where_both_rows_are_inactive(skewed, tight_limits):
    pairs = self_join_on_keys(skewed, ["key"], active="set_id % 5 = 0")
    expected = [
        (a, b)
        for (a, key_a), (b, key_b) in combinations(collect_rows(skewed), 2)
        if key_a == key_b and a * b % 5 == 0
    ]
    assert_same_rows(
        pairs.selectExpr("least(set_a, set_b)", "greatest(set_a, set_b)"), expected
    )


def test_probe_join_tiles_large_probe_side(skewed, tight_limits):
    probes = skewed.filter("set_id < 200").withColumnRenamed("set_id", "probe")
    table = skewed.union(skewed.filter("set_id < 9"))
    joined = probe_join(probes, table, ["key"], 200)
    assert_same_rows(joined, collect_rows(table.join(probes, "key")))
    assert get_largest_partition_share(joined) < 0.5


def test_lookup_join_salts_hot_key_for_large_input(spark, skewed, tight_limits):
    table = spark.range(40).selectExpr("id AS key", "array(id) AS payload")
    assert_same_rows(
        lookup_join(skewed, 300, {"key": table}, "left"),
        collect_rows(skewed.join(table, "key", "left")),
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    table = spark.range(100_000, numPartitions=3).selectExpr(
        "id", "id % 16 AS band", "md5(string(id)) AS bucket"
    )
    with_partition_id = table.selectExpr("*", "spark_partition_id() AS home")
    keys = (
        table.filter("id % 20 = 0")
        .selectExpr("int(band) AS band", "bucket")
        .union(spark.sql("SELECT null, null"))
    )
    filtered_rows = collect_rows(
        prefilter_by_keys(with_partition_id, keys, 5001).selectExpr(
            "id", "home = spark_partition_id()"
        )
    )
    assert set(filtered_rows) >= {
        (expected_id, True) for expected_id in range(0, 100_000, 20)
    }
    assert len(filtered_rows) < 5050
    assert prefilter_by_keys(table, keys.limit(0), 0).isEmpty()


def test_prefilter_fits_broadcast_limit_or_is_skipped(spark, tight_limits):
    table = spark.range(10_000)
    filtered_keys = {
        key for (key,) in collect_rows(prefilter_by_keys(table, spark.range(700), 700))
    }
    assert filtered_keys >= set(range(700)) and 1500 < len(filtered_keys) < 5000
    assert prefilter_by_keys(table, spark.range(800), 800) is table


def test_salted_join_distributes_hot_and_null_keys(spark, tight_limits):
    table = spark.range(5).selectExpr("id AS key", "-id AS value")
    for hot_key in ("0L", "bigint(null)"):
        df = spark.range(900).selectExpr("id", f"if(id % 10 = 0, id, {hot_key}) AS key")
        joined = salted_join(df, table, "key", "id", "left")
        assert_same_rows(joined, collect_rows(df.join(table, "key", "left")))
        assert get_largest_partition_share(joined) < 0.6


def test_catalog_join_with_long_uris_skips_broadcast_and_distributes_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr("kindred.plans.joins.BROADCAST_BYTES", 1000)
    catalog = spark.sql("SELECT 'hit' AS track_uri, repeat('x', 2000) AS artist_uri")
    tracks = _join_catalog(
        spark.range(20_000).selectExpr("id AS pid", "array('hit') AS items"), catalog
    )
    assert "SortMergeJoin" in tracks._jdf.queryExecution().executedPlan().toString()
    assert get_largest_partition_share(tracks) < 0.6


def test_group_totals_match_window_functions(skewed):
    totals = with_group_totals(
        skewed, ["key"], "set_id", size=("sum", "1"), first=("min", "set_id")
    )
    window_exprs = [
        "count(*) OVER (PARTITION BY key)",
        "min(set_id) OVER (PARTITION BY key)",
    ]
    assert_same_rows(
        totals, collect_rows(skewed.selectExpr("key", "set_id", *window_exprs))
    )


def test_range_partitioned_ranking_of_large_groups_matches_row_number(
    skewed, tight_limits
):
    order_by = [expr("set_id % 7").desc(), "set_id"]
    expected = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        rank_within_group(skewed, ["key"], order_by, 300), collect_rows(expected)
    )


def test_values_at_ranks_match_sorted_column(skewed):
    sorted_keys = sorted(key for _, key in collect_rows(skewed))
    ranks = [300, 1, 1, *range(2, 300, 7)]
    assert values_at_ranks(skewed, "key", ranks) == [
        sorted_keys[rank - 1] for rank in ranks
    ]


def test_top_rows_orders_by_all_sort_keys(skewed):
    assert collect_rows(top_rows(skewed, ["key", "-set_id"], 2)) == [
        (1, 297, 0),
        (2, 294, 0),
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch.new_scratch_path(spark, "probe")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_deletes_only_its_own_files_on_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_folder(spark):
        inner_df, row_count = scratch.materialize_with_count(spark.range(5))
        scratch_file = inner_df.inputFiles()[0].removeprefix("file:")
        assert row_count == 5 and os.path.exists(scratch_file)
    assert not os.path.exists(scratch_file)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "probe")

"""Corpus profiling to help choose filters, thresholds and cluster sizes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, size, sort_array

from kindred.functions.sets import item_set, list_length
from kindred.plans.partitioning import repartition_if_few_files
from kindred.settings import MIN_ENTRIES

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def _approx_count_distinct(column: str, alias: str) -> Column:
    return expr(
        f"hll_sketch_estimate(hll_sketch_agg({column}, {_SKETCH_BITS})) AS {alias}"
    )


def compute_playlist_sizes(playlists: DataFrame) -> DataFrame:
    """Return the number of `entries` and `distinct_tracks` for each playlist."""
    size_columns = [
        list_length("tracks").alias("entries"),
        size(item_set("tracks")).alias("distinct_tracks"),
    ]
    return playlists.select("pid", *size_columns)


def compute_exact_profile(
    playlists: DataFrame, min_entries: int = MIN_ENTRIES
) -> DataFrame:
    """Return one row with the total and eligible playlist counts and the overall mean, median and maximum length."""
    histogram = playlists.groupBy(list_length("tracks").alias("length")).count()
    return histogram.selectExpr(
        "coalesce(sum(count), 0) AS playlists",
        f"coalesce(sum(count) FILTER (WHERE length >= {min_entries}), 0) AS eligible",
        "sum(length * count) / sum(count) AS mean_length",
        "percentile(length, 0.5, count) AS median_length",
        "max(length) AS max_length",
    )


def compute_approximate_profile(playlists: DataFrame) -> DataFrame:
    """Return one row of totals, distinct counts and length percentiles, using a single pass and fixed-size sketches."""
    sets = repartition_if_few_files(playlists, "pid").select(
        list_length("tracks").alias("length"),
        sort_array(item_set("tracks")).alias("items"),
    )
    # Count each playlist once by keeping its length and digest only on its first row (an empty playlist has one row).
    exploded = (
        sets.selectExpr("*", "if(size(items) > 0, xxhash64(items), null) AS digest")
        .selectExpr("length", "digest", "posexplode_outer(items) AS (place, item)")
        .selectExpr(
            "if(place > 0, null, length) AS length",
            "if(place > 0, null, digest) AS digest",
            "if(item IS NULL, null, xxhash64(item)) AS token",
        )
    )
    totals = exploded.agg(
        expr("count(length) AS playlists"),
        expr("coalesce(sum(length), 0) AS entries"),
        _approx_count_distinct("token", "distinct_tracks"),
        _approx_count_distinct("digest", "distinct_sets"),
        expr("percentile_approx(length, array(0.5, 0.95, 0.99), 10000) AS lengths"),
    )
    return totals.selectExpr(
        "* EXCEPT (lengths)",
        "lengths[0] AS length_p50",
        "lengths[1] AS length_p95",
        "lengths[2] AS length_p99",
    )


def find_frequent_tracks(
    track_adds: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return exact `adds` and estimated `playlists` for tracks that make up at least `min_support` of all additions.

    A first pass with a fixed number of counters (Karp, Shenker and Papadimitriou, 2003) finds a
    superset of these heavy hitters, so the long tail of tracks is never shuffled.
    """
    valid_adds = track_adds.filter("track_uri IS NOT NULL")
    candidates = valid_adds.freqItems(["track_uri"], min_support / 2).selectExpr(
        "explode(track_uri_freqItems) AS track_uri"
    )
    return (
        valid_adds.join(broadcast(candidates), "track_uri", "left_semi")
        .groupBy("track_uri")
        .agg(expr("count(*) AS adds"), _approx_count_distinct("pid", "playlists"))
        .filter(f"adds >= {math.ceil(valid_adds.count() * min_support - 1e-6)}")
    )

"""Skew-resistant joins that keep tasks balanced when one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join by input size. That is enough when each narrow
row matches one narrow row, but not when the output is far larger than the input. In that case the
rows of a hot key are salted into blocks, and each block, or each tile (a pair of blocks), becomes
a separate join key.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from kindred.plans.partitioning import (
    parallelism,
    repartition_across_tasks,
    with_column_computed_once,
)
from kindred.plans.scratch import materialize_with_count

# Broadcast limits: the maximum row count, and the maximum total bytes of string and array data.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20

# Keys with more rows than this are split into blocks.
BLOCK_ROWS = 500

# Number of hash slots used to pre-count rows during hot key detection.
_HOT_KEY_SLOTS = 1 << 14

# Number of 64-bit words per Bloom filter block (one row). The false positive rate is about 1 in 30,000
# at the default number of keys per block, and 1 in 3 at the maximum.
_BLOOM_WORDS = 8
_DEFAULT_BLOOM_KEYS = 16
_MAX_BLOOM_KEYS = 128

# Number of 64-bit words per block (one row) of a row position bitmap.
_POSITION_BITMAP_WORDS = 8


def fits_broadcast(rows: int, content_bytes: int | None = None) -> bool:
    """Return whether the row count and the bytes of string and array data are within the broadcast limits."""
    return rows <= BROADCAST_ROWS and (content_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(
    df: DataFrame, rows: int, content_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint to `df` if the given upper bounds on its size are within the broadcast limits."""
    return broadcast(df) if fits_broadcast(rows, content_bytes) else df


def with_side_suffix(
    df: DataFrame, side: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Rename columns for one side of a pair: `size` becomes `size_a` and `set_id` becomes `set_a`."""
    return df.toDF(
        *(
            name if name in exclude else f"{name.removesuffix('_id')}_{side}"
            for name in df.columns
        )
    )


def join_both_sides(
    pairs: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow `table`, unique on `key`, to both sides of each pair, with the suffixes `_a` and `_b`."""
    for side in "ab":
        pairs = pairs.join(
            with_side_suffix(table, side), f"{key.removesuffix('_id')}_{side}", how
        )
    return pairs


def _build_bloom_filter(
    table: DataFrame, keys_df: DataFrame, max_keys: int
) -> tuple[DataFrame, Column] | None:
    """Return a Bloom filter of `keys_df` and its join condition for `table`, or None if the keys exceed capacity."""
    num_blocks = min(
        max_keys // _DEFAULT_BLOOM_KEYS + 1,
        BROADCAST_ROWS,
        BROADCAST_BYTES // (8 * _BLOOM_WORDS),
    )
    if max_keys >= num_blocks * _MAX_BLOOM_KEYS:
        return None
    # Equal numbers of different widths hash differently, so cast both sides to the table's types.
    key_sql = ", ".join(
        f"try_cast({name} AS {dict(table.dtypes)[name]})" for name in keys_df.columns
    )
    block = f"pmod(xxhash64(0, {key_sql}), {num_blocks})"
    key_hash = f"xxhash64({key_sql})"
    masks = {
        f"bloom_{i}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BLOOM_WORDS)
    }
    bloom = keys_df.groupBy(expr(f"{block} AS bloom_block"))
    bloom = bloom.agg(
        *(expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    )
    condition = " AND ".join(
        [
            f"bloom_block = {block}",
            *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
        ]
    )
    return broadcast(bloom), expr(condition)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Drop most rows of `table` that match none of the (at most `max_keys`) keys in `keys_df`, without shuffling it.

    Use this before joining a huge table with a side that is too large to broadcast. Only a split-block
    Bloom filter of that side is broadcast (Putze, Sanders and Singler, WEA 2007), sized to fit the
    broadcast limits. There are no false negatives; if the keys exceed the filter's capacity, all rows are kept.
    """
    if (bloom_join := _build_bloom_filter(table, keys_df, max_keys)) is None:
        return table
    bloom, condition = bloom_join
    # A semi-join would be pushed below the expressions that compute the keys, re-evaluating them for every word.
    return table.join(bloom, condition).drop(*bloom.columns)


def split_by_keys(
    table: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows that may match a key in `keys_df` and definite non-matches, which can skip a join."""
    key_count = keys_df.count() if key_count is None else key_count
    bloom_join = _build_bloom_filter(table, keys_df, key_count)
    return prefilter_by_keys(table, keys_df, key_count), (
        table.join(*bloom_join, "left_anti") if bloom_join else table.limit(0)
    )


def left_join_sparse(
    rows: DataFrame, table: DataFrame, table_rows: int, key: str | list[str]
) -> DataFrame:
    """Left-join `table`, which is unique on `key`, shuffling almost none of the unmatched rows."""
    if fits_broadcast(table_rows):
        return rows.join(broadcast(table), key, "left")
    candidates, unmatched = split_by_keys(rows, table.select(key), table_rows)
    return candidates.join(table, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def try_prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows of `table` whose `key` is not in `keys_df`, as far as possible without shuffling it.

    Use this before expensive work on a table when only some of its rows are looked up afterwards.
    """
    if (key_count := keys_df.count()) > BROADCAST_ROWS:
        return prefilter_by_keys(table, keys_df.select(key), key_count)
    return table.join(broadcast(keys_df.select(key)), key, "left_semi")


def semi_join(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of a wide `table` whose `key` is in `keys_df`, shuffling only keys where possible.

    For large key sets, broadcast a Bloom filter and then remove its few false positives with an anti-join.
    """
    keys_df, key_count = materialize_with_count(keys_df.select(key).distinct())
    if fits_broadcast(key_count):
        return table.join(broadcast(keys_df), key, "left_semi")
    candidates = prefilter_by_keys(
        table.filter(f"{key} IS NOT NULL"), keys_df, key_count
    )
    false_positives = materialize_with_count(
        candidates.select(key).join(keys_df, key, "left_anti")
    )
    return candidates.join(broadcast_if_small(*false_positives), key, "left_anti")


def can_broadcast_positions(rows: float) -> bool:
    """Return whether `drop_by_position` can safely broadcast its bitmap for a table with this many rows."""
    return fits_broadcast(rows / (64 * _POSITION_BITMAP_WORDS), rows / 8)


def drop_by_position(
    table: DataFrame, rows_to_drop: DataFrame, position_col: str
) -> DataFrame:
    """Drop rows whose `position_col` (a `file` and a `row` index) is in `rows_to_drop`, without shuffling `table`."""
    block = f"struct({position_col}.file AS file, {position_col}.row div {64 * _POSITION_BITMAP_WORDS} AS block)"
    word = f"{position_col}.row div 64 % {_POSITION_BITMAP_WORDS}"
    mask = f"shiftleft(1L, int({position_col}.row % 64))"
    words = ", ".join(
        f"bit_or(if({word} = {i}, {mask}, 0))" for i in range(_POSITION_BITMAP_WORDS)
    )
    bitmaps = rows_to_drop.groupBy(expr(f"{block} AS place_block")).agg(
        expr(f"array({words}) AS place_bits")
    )
    joined = table.join(broadcast(bitmaps), expr(f"place_block = {block}"), "left")
    return joined.filter(f"(coalesce(place_bits[int({word})], 0) & {mask}) = 0").drop(
        *bitmaps.columns
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt: str, **totals: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without sending a whole group to one task.

    Each total is (`sum`, `min` or `max`, SQL expression). Groups are split into buckets by the `salt`
    column, and only the partial aggregates of those buckets are merged.
    """
    salted_keys = [*keys, "piece"]
    salted = rows.selectExpr(
        "*", f"pmod(xxhash64({salt}), {4 * parallelism(rows.sparkSession)}) AS piece"
    )
    subtotals = salted.groupBy(*salted_keys).agg(
        *(expr(f"{agg}({sql}) AS {name}") for name, (agg, sql) in totals.items())
    )
    total_exprs = (
        f"{agg}({name}) OVER (PARTITION BY {', '.join(keys)}) AS {name}"
        for name, (agg, _) in totals.items()
    )
    return salted.join(
        subtotals.selectExpr(*salted_keys, *total_exprs).hint("merge"), salted_keys
    ).drop("piece")


def _max_blocks_per_side(spark: SparkSession) -> int:
    """Return the number of blocks per side that gives each task a few tiles; more would only replicate rows."""
    return 3 * math.isqrt(parallelism(spark)) + 2


def _select_hottest_keys(
    counts: DataFrame, keys: Sequence[str], cost_sql: str
) -> DataFrame:
    """Select the most expensive keys, at least one per task, so that no other key exceeds a task's fair share."""
    limit = min(BROADCAST_ROWS, max(256, parallelism(counts.sparkSession)))
    return broadcast(counts.orderBy(expr(cost_sql).desc(), *keys).limit(limit))


def _filter_hot_key_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash keys into a fixed number of slots and keep the rows of the largest slots, which contain the hot keys.

    Counting every key instead would shuffle about as many rows as the join itself.
    """
    slotted = rows.selectExpr(
        "*", f"pmod(xxhash64({', '.join(keys)}), {_HOT_KEY_SLOTS}) AS crowd_slot"
    )
    hot_slots = slotted.groupBy("crowd_slot").count().filter(f"count > {BLOCK_ROWS}")
    top_slots = hot_slots.orderBy(desc("count"), "crowd_slot").limit(
        4 * max(256, parallelism(rows.sparkSession))
    )
    return slotted.join(broadcast(top_slots.drop("count")), "crowd_slot").drop(
        "crowd_slot"
    )


def key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row `count` of each candidate hot key."""
    return _filter_hot_key_candidates(rows.select(*keys), keys).groupBy(*keys).count()


def _find_hot_keys(
    rows: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Return the hottest values of `key`, each with its number of salt buckets (`pieces`)."""
    hot_keys = (key_counts(rows, [key]) if counts is None else counts).filter(
        f"count > {BLOCK_ROWS}"
    )
    num_buckets_sql = f"least(ceil(count / {BLOCK_ROWS}), {4 * parallelism(rows.sparkSession)}) AS pieces"
    return _select_hottest_keys(hot_keys, [key], "count").selectExpr(
        key, num_buckets_sql
    )


def _join_with_salted_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt: str,
    how: str,
    strategy: str,
) -> DataFrame:
    """Join after salting hot and null keys in `rows` and replicating the matching `table` rows to each salt bucket."""

    def with_salt_bucket(df: DataFrame, bucket_sql: str) -> DataFrame:
        with_bucket_counts = df.join(hot_keys.toDF(key, "join_pieces"), key, "left")
        return with_bucket_counts.selectExpr(*df.columns, f"{bucket_sql} AS join_piece")

    num_buckets_sql = f"coalesce(join_pieces, if({key} IS NULL, {4 * parallelism(rows.sparkSession)}, 1))"
    salted = with_salt_bucket(rows, f"pmod(xxhash64({salt}), {num_buckets_sql})")
    replicated = with_salt_bucket(
        table, "explode(sequence(0, coalesce(join_pieces, 1) - 1))"
    )
    return salted.join(replicated.hint(strategy), [key, "join_piece"], how).drop(
        "join_piece"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `table`, which has few rows per `key`, to `rows`, which may be arbitrarily skewed on that key.

    The SQL expressions in `salt` distinguish rows with the same key. Pass `counts` (the key and an
    estimated row `count`) to skip counting rows per key; it only affects task balance.
    """
    return _join_with_salted_keys(
        rows, table, key, _find_hot_keys(rows, key, counts), salt, how, "merge"
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    table_rows: int,
    key: str,
    salt: str,
    how: str = "inner",
    content_bytes: int = 0,
) -> DataFrame:
    """Broadcast-join a `table` of known size if it fits the broadcast limits; otherwise use `salted_join`."""
    if fits_broadcast(table_rows, content_bytes):
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, salt, how)


def repartition_salted(rows: DataFrame, key: str, salt: str) -> DataFrame:
    """Repartition by `key` and a new `piece` column: a bucket derived from `salt` for hot keys, otherwise null."""
    with_bucket_counts = rows.join(_find_hot_keys(rows, key), key, "left")
    return repartition_across_tasks(
        with_bucket_counts.selectExpr(
            *rows.columns, f"pmod(xxhash64({salt}), pieces) AS piece"
        ),
        key,
        "piece",
    )


def lookup_join(
    rows: DataFrame,
    row_count: int,
    tables: Mapping[str, DataFrame],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join wide lookup tables, each unique on its join key in `tables`, to at most `row_count` narrow rows.

    For small inputs, the keys are broadcast as a filter so that unmatched table rows are not shuffled. Large
    inputs use a Bloom filter and salt their hot keys. `strategy` is the join hint for the lookup joins.
    """
    keys_df = rows.selectExpr(f"explode(array({', '.join(tables)})) AS wanted")
    if len(tables) * row_count <= BROADCAST_ROWS:
        for key, table in tables.items():
            rows = rows.join(
                table.join(broadcast(keys_df.toDF(key)), key, "left_semi").hint(
                    strategy
                ),
                key,
                how,
            )
        return rows

    hot_keys = _find_hot_keys(keys_df, "wanted")
    salt = ", ".join(rows.columns)
    for key, table in tables.items():
        prefiltered = prefilter_by_keys(
            table, keys_df.toDF(key), len(tables) * row_count
        )
        rows = _join_with_salted_keys(
            rows, prefiltered, key, hot_keys, salt, how, strategy
        )
    return rows


def lookup_join_both_sides(
    pairs: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like `join_both_sides`, but for a table with wide rows."""
    sides = {
        f"{key.removesuffix('_id')}_{side}": with_side_suffix(table, side)
        for side in "ab"
    }
    return lookup_join(pairs, pairs.count(), sides, how)


def self_join_on_keys(
    entries: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    active: str = "true",
) -> DataFrame:
    """Self-join `entries` on `keys`, returning one row per key and unordered pair of its sets.

    `entries` must have a `set_id`; non-key columns are returned with the suffixes `_a` and `_b`. Filters
    on the result are pushed into the join. Two entries are paired only if at least one satisfies the SQL
    predicate `active`. Pass `counts` (the keys and an estimated row `count`) to skip counting rows per
    key; it only affects task balance.
    """
    max_blocks = _max_blocks_per_side(entries.sparkSession)
    counts = key_counts(entries, keys) if counts is None else counts
    hot_keys = counts.filter(f"count > {BLOCK_ROWS}").select(
        *keys, col("count").alias("crowd")
    )
    num_blocks_sql = (
        f"int(least(ceil(coalesce(crowd, 1) / {BLOCK_ROWS}), {max_blocks}))"
    )
    salted = entries.join(
        _select_hottest_keys(hot_keys, keys, "crowd"), list(keys), "left"
    ).selectExpr(
        *entries.columns,
        f"int(pmod(xxhash64(set_id), {num_blocks_sql})) AS own_block",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS other_block",
    )
    tiled = salted.selectExpr(
        *entries.columns,
        f"least(own_block, other_block) * {max_blocks} + greatest(own_block, other_block) AS tile",
        "own_block - other_block AS lean",
    )
    tile_keys = [*keys, "tile"]
    # Flag active entries after the shuffle so that both sides of the join reuse the same exchange.
    tiled = with_column_computed_once(
        repartition_across_tasks(tiled, *tile_keys), "active", expr(active)
    )
    # Within a tile, two rows are paired only if they come from different blocks or the tile has a single block.
    return (
        with_side_suffix(tiled, "a", tile_keys)
        .join(
            with_side_suffix(tiled.filter("active"), "b", tile_keys).hint("merge"),
            tile_keys,
        )
        .filter("if(active_a, set_a < set_b, set_a != set_b) AND lean_a + lean_b = 0")
        .drop("tile", "lean_a", "lean_b", "active_a", "active_b")
    )


def probe_join(
    probes: DataFrame, table: DataFrame, keys: Sequence[str], probe_rows: int
) -> DataFrame:
    """Run a many-to-many inner join of at most `probe_rows` narrow probes with a table of any size.

    A small probe side is broadcast, so the table is not shuffled. Otherwise the table is prefiltered
    by the probe keys and both sides are shuffled into tiles.
    """
    if probe_rows <= BROADCAST_ROWS:
        return table.join(broadcast(probes), list(keys))

    table, max_blocks = prefilter_by_keys(
        table, probes.select(*keys), probe_rows
    ), _max_blocks_per_side(table.sparkSession)
    tagged_keys = probes.selectExpr(*keys, "true AS is_probe").union(
        table.selectExpr(*keys, "false")
    )
    block_counts = (
        _filter_hot_key_candidates(tagged_keys, keys)
        .groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(is_probe) / {BLOCK_ROWS}) AS across"),
            expr(f"ceil(count_if(NOT is_probe) / {BLOCK_ROWS}) AS down"),
        )
        .filter("across * down > 1")
    )
    grids = _select_hottest_keys(block_counts, keys, "across * down").selectExpr(
        *keys,
        f"least(across, {max_blocks * max_blocks} div least(down, {max_blocks})) AS across",
        f"least(down, {max_blocks * max_blocks} div least(across, {max_blocks})) AS down",
    )
    tile_keys = [*keys, "tile_across", "tile_down"]

    def repartition_by_tile(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        salted = df.join(grids, list(keys), "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({salted_axis}, 1)) AS tile_{salted_axis}",
            f"explode(sequence(0, coalesce({replicated_axis}, 1) - 1)) AS tile_{replicated_axis}",
        )
        return repartition_across_tasks(salted, *tile_keys).hint("merge")

    joined = repartition_by_tile(table, "down", "across").join(
        repartition_by_tile(probes, "across", "down"), tile_keys
    )
    return joined.drop("tile_across", "tile_down")

"""Locality-aware pair scoring that avoids shuffling a set's items once per pair.

Neighbour search candidates are clustered: a set's candidates are mostly candidates of each other.
A few rounds of label propagation group these sets into clusters (the `district` column), and each pair
is scored in the cluster of its larger set. A set is then shuffled once to each cluster that needs it,
however many pairs it has there. Clustering affects only partitioning; every pair is still scored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, mode

from kindred.operators.distinct_sets import DistinctSets
from kindred.plans.joins import (
    broadcast_or_salted_join,
    prefilter_by_keys,
    with_side_suffix,
)
from kindred.plans.partitioning import parallelism
from kindred.plans.scratch import materialize, materialize_with_count

# Label propagation rounds. In each round, a set takes the most common cluster label among its neighbours.
VOTES = 3

# Clusters are hashed into cells whose pairs total roughly this many items. Much larger cells are split into tiles.
CELL_ITEMS = 2_000_000

# Target number of cells sorted per task, and of items compared per vectorized chunk.
_TASK_CELLS = 16
_ITEMS_PER_CHUNK = 1 << 19


def _score_tile_pairs(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Compute `jaccard` for the pairs in one tile. `sets` must contain every set they reference."""
    items = sets["items"].combine_chunks()
    encoded_items = pa.ListArray.from_arrays(
        items.offsets, items.values.dictionary_encode().indices
    )
    set_indices = [
        pc.index_in(pairs[side], sets["set_id"].combine_chunks()).to_numpy()
        for side in ("set_a", "set_b")
    ]
    set_indices = np.column_stack(set_indices)
    pair_sizes = items.value_lengths().to_numpy()[set_indices].sum(axis=1)
    intersection_sizes = np.zeros(len(set_indices), np.int64)
    chunk_boundaries = (
        np.flatnonzero(np.diff(np.cumsum(pair_sizes) // _ITEMS_PER_CHUNK)) + 1
    )
    for chunk in np.split(np.arange(len(set_indices)), chunk_boundaries):
        # After sorting the packed (pair index, item) keys, an item in both sets appears as adjacent duplicates.
        keys = np.sort(
            np.repeat(chunk, pair_sizes[chunk]) << 32
            | encoded_items.take(set_indices[chunk].ravel()).flatten().to_numpy()
        )
        intersection_sizes += np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(set_indices)
        )
    return pa.table(
        {
            "set_a": pairs["set_a"],
            "set_b": pairs["set_b"],
            "jaccard": intersection_sizes / (pair_sizes - intersection_sizes),
        }
    )


class LocalityPartitionedSets:
    """The sets of a corpus, clustered using `guides`: edges from each set (`set_a`) to a few likely neighbours (`set_b`)."""

    def __init__(self, corpus: DistinctSets, guides: DataFrame):
        self.corpus = corpus
        guides = guides.selectExpr("set_a", "set_b AS set_id")
        source_id = col("set_a").alias("set_id")
        labels = guides.groupBy(source_id).agg(
            expr("min(least(hash(set_a), hash(set_id))) AS district")
        )
        for _ in range(VOTES):
            labels = (
                guides.join(labels, "set_id")
                .groupBy(source_id)
                .agg(mode("district", True).alias("district"))
            )
        labels = corpus.sets.select("set_id", "size").join(labels, "set_id", "left")
        self._homes = materialize(
            labels.withColumn("district", coalesce("district", F.hash("set_id")))
        )

    def tiled(self, pairs: DataFrame, num_cells: int) -> DataFrame:
        """Assign each pair a `tile`, the partition key used for scoring."""
        for side, other_side in ("ab", "ba"):
            pairs = broadcast_or_salted_join(
                pairs,
                with_side_suffix(self._homes, side),
                self.corpus.list_count,
                f"set_{side}",
                f"set_{other_side}",
            )
        cell_sql = f"pmod(hash(if(size_a >= size_b, district_a, district_b)), {num_cells}) AS cell"
        cell_pairs = materialize(
            pairs.selectExpr("set_a", "set_b", cell_sql, "size_a + size_b AS sizes")
        )
        grid_sizes = cell_pairs.groupBy("cell").agg(
            expr(f"ceil(sqrt(sum(sizes) / {2 * CELL_ITEMS})) AS side")
        )
        pairs_with_grid = broadcast_or_salted_join(
            cell_pairs,
            *materialize_with_count(grid_sizes.filter("side > 1")),
            "cell",
            "set_a, set_b",
            "left",
        )
        tile_offset_sql = "coalesce(pmod(xxhash64(set_a), side) * side + pmod(xxhash64(set_b), side), 0)"
        return pairs_with_grid.selectExpr(
            "set_a", "set_b", f"cell + {num_cells} * {tile_offset_sql} AS tile"
        )

    def deliveries(self, tiled_pairs: DataFrame) -> DataFrame:
        """Replicate each set's `set_id` and hashed `items` once per `tile` that references it."""
        tile_set_ids = tiled_pairs.selectExpr(
            "tile", "explode(array(set_a, set_b)) AS set_id"
        )
        tiles_by_set, set_count = materialize_with_count(
            tile_set_ids.groupBy("set_id").agg(expr("collect_set(tile) AS tiles"))
        )
        sets = self.corpus.hashed.lists.selectExpr("pid AS set_id", "items")
        if set_count < self.corpus.list_count - self.corpus.copied_count:
            sets = prefilter_by_keys(sets, tiles_by_set.select("set_id"), set_count)
        return sets.join(tiles_by_set.hint("merge"), "set_id").selectExpr(
            "explode(tiles) AS tile", "set_id", "items"
        )


def verify(pairs: DataFrame, partitioned_sets: LocalityPartitionedSets) -> DataFrame:
    """Compute `jaccard` for each pair of non-empty sets, using all of their hashed items."""
    pairs, pair_count = materialize_with_count(pairs)
    num_cells = (
        2
        * pair_count
        * partitioned_sets.corpus.item_count
        // max(partitioned_sets.corpus.list_count, 1)
        // CELL_ITEMS
        + 1
    )
    tiled_pairs = partitioned_sets.tiled(pairs, num_cells)
    num_partitions = max(parallelism(pairs.sparkSession), num_cells // _TASK_CELLS)
    grouped_pairs, grouped_sets = (
        df.repartition(num_partitions, "tile").groupBy("tile")
        for df in (tiled_pairs, partitioned_sets.deliveries(tiled_pairs))
    )
    schema = pairs.selectExpr("set_a", "set_b", "double(null) AS jaccard").schema
    return grouped_pairs.cogroup(grouped_sets).applyInArrow(_score_tile_pairs, schema)

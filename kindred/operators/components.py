"""Connected components of a graph with integer node IDs and arbitrary diameter.

Each task first reduces its partition's edges to a spanning forest, so dense clusters of near-duplicates
shrink before any shuffle. While many edges remain, every node is contracted into a random neighbor,
which shrinks the graph by a constant factor per iteration regardless of topology (Bögeholz, Brand and Todor,
ICDE 2020). A single task processes the remaining graph once it is known to be small enough.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kindred.operators.distinct_sets import symmetrize_pairs
from kindred.plans.joins import join_both_sides, with_group_totals
from kindred.plans.scratch import materialize, materialize_with_count

# Maximum number of edges that a task buffers in memory (32 MB).
TASK_EDGES = 2_000_000


def _link_to_component_min(edges: pa.Table) -> pa.RecordBatch:
    """Link each node (`set_a`) to the smallest node in its component (`set_b`), omitting self-loops."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"set_a": nodes[is_non_root], "set_b": nodes[root][is_non_root]}
    )


def _spanning_forest(edges: DataFrame) -> DataFrame:
    """Reduce the number of edges within each partition while preserving connectivity."""
    max_edges = TASK_EDGES

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= max_edges:
                yield _link_to_component_min(pa.Table.from_batches(buffer))
                buffer, edge_count = [], 0
        if buffer:
            yield _link_to_component_min(pa.Table.from_batches(buffer))

    return edges.mapInArrow(reduce_partition, "set_a bigint, set_b bigint")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node (`set_id`) with the smallest node ID in its `component`.

    `input_edges` has the columns `set_a` and `set_b`. A node missing from the output is the smallest in its component.
    """
    edges, edge_count = materialize_with_count(
        _spanning_forest(input_edges.selectExpr("bigint(set_a)", "bigint(set_b)"))
    )
    contractions: list[DataFrame] = []
    while edge_count > TASK_EDGES:
        priority_template = "least(struct(xxhash64(set_a, {0}), set_a AS node), struct(xxhash64(set_b, {0}), set_b AS node))"
        edges_by_node = symmetrize_pairs(edges, ["set"]).groupBy(
            col("set_a").alias("set_id")
        )
        contractions.append(
            materialize(
                edges_by_node.agg(
                    expr(
                        f"min({priority_template.format(len(contractions))}).node AS leader"
                    )
                )
            )
        )
        contracted = join_both_sides(edges, contractions[-1], "set_id").filter(
            "leader_a != leader_b"
        )
        contracted = contracted.selectExpr(
            "least(leader_a, leader_b) AS set_a",
            "greatest(leader_a, leader_b) AS set_b",
        )
        edges, edge_count = materialize_with_count(contracted.distinct())

    labels = _spanning_forest(edges.coalesce(1)).toDF("set_id", "component")
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        propagated = leaders.join(
            labels.withColumnRenamed("set_id", "leader"), "leader", "left"
        )
        labels = materialize(
            propagated.selectExpr("set_id", "coalesce(component, leader) AS component")
        )
    labels_with_min = with_group_totals(
        labels, ["component"], "set_id", smallest=("min", "set_id")
    )
    return labels_with_min.selectExpr("set_id", "smallest AS component")

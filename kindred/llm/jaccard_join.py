"""N-gram Jaccard similarity self-join of a corpus, using a sharded MinHash LSH forest.

1. Documents with the same shingle set are deduplicated into one set with a copy count.
2. Sets that share no top node of the forest with another set cannot be found by any search, and are skipped.
3. Each remaining set is assigned to a hub, the most central set that shares a node with it. Sets with
   the same hub form a family, and families are partitioned into shards of bounded size.
4. A family that needs several shards is first compared with its hub. The sets close enough to the
   hub form a clique: each is provably linked with all the others, so no pairwise comparison is needed.
5. Every other set is searched in its own shard, and probes each other shard that contains one of its top nodes.

Tasks verify candidates exactly, and emit only each set's link count and a spanning forest of the
links, so a family of m near-duplicates never produces m * m rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kindred.llm.arrays import matrix_to_list_array
from kindred.llm.documents import (
    prepare_for_python_tasks,
    select_id_and_text,
    deduplicate_by_id,
    exclude_documents,
)
from kindred.llm.lsh_forest import LshForestConfig, ForestShard
from kindred.llm.words import iter_text_chunks
from kindred.operators.components import connected_components
from kindred.plans.joins import (
    broadcast_or_salted_join,
    try_prefilter_by_keys,
    self_join_on_keys,
    salted_join,
    with_group_totals,
)
from kindred.plans.partitioning import repartition_across_tasks
from kindred.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_count,
)

# Approximate shard size limits, in sets and in shingles; whichever is reached first applies.
SHARD_SETS = 512
SHARD_SHINGLES = 1 << 20

# A shard probed by many outside sets (visitors) is replicated, once per lane. Its own sets are residents
# in lane 0, where they are compared with each other, and hosts (indexed only) in the other lanes.
_RESIDENT, _HOST, _VISITOR = range(3)

_ROWS_PER_BATCH = 10_000

# Tests whether a set is close enough to a hub to skip comparison with the hub's other close sets.
# Takes the hub's size, the set's size and the size of their intersection.
_SimilarityPredicate = Callable[[int, int, int], bool]


class _Entry(NamedTuple):
    shard: int
    lane: int
    role: int
    set_id: int
    copies: int
    shingles: np.ndarray
    labels: np.ndarray


def _compute_signatures(docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return the `digest`, `size` and top `nodes` of each document's shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, bounds = forest.shingle_sets(chunk["text"])
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, bounds[1:-1])
            ]
            columns = [
                chunk["doc_id"],
                digests,
                np.diff(bounds),
                matrix_to_list_array(forest.top_nodes(shingles, bounds)),
            ]
            yield pa.record_batch(columns, ["doc_id", "digest", "size", "nodes"])

    return prepare_for_python_tasks(docs, "doc_id").mapInArrow(
        hash_batches, "doc_id long, digest binary, size long, nodes array<long>"
    )


def _explode_shared_nodes(sets: DataFrame) -> DataFrame:
    """Return one row per set and shared top `node`. A set's `centrality` is the total size of its shared nodes."""
    set_nodes = sets.selectExpr("set_id", "explode(nodes) AS node")
    shared_nodes = materialize(set_nodes.groupBy("node").count().filter("count > 1"))
    with_counts = salted_join(
        set_nodes, shared_nodes, "node", "set_id", counts=shared_nodes
    )
    return with_counts.selectExpr(
        "set_id", "node", "sum(count) OVER (PARTITION BY set_id) AS centrality"
    )


def _assign_hubs(set_nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the `hub`, `copies` and shard `load` of each set in `set_nodes`."""
    with_leaders = with_group_totals(
        set_nodes, ["node"], "set_id", leader=("min", "struct(-centrality, set_id)")
    )
    set_loads = sets.selectExpr(
        "set_id", "copies", f"greatest(size, {SHARD_SHINGLES // SHARD_SETS}) AS load"
    )
    return (
        with_leaders.groupBy("set_id")
        .agg(expr("min(leader).set_id AS hub"))
        .join(set_loads, "set_id")
    )


def _shard_assignment_sql(load_column: str) -> str:
    """Build a SQL expression that hash-partitions a group's sets into shards, given the group's total load."""
    return f"pmod(xxhash64(set_id), ceil({load_column} / {SHARD_SHINGLES}))"


def _homes(members: DataFrame, close_sets: DataFrame) -> DataFrame:
    """Return each member's home `shard`, whether it is `loose` (not close to its `hub`), and its `group_copies`.

    Each family is split into two groups, the loose sets and the close sets. A group has one or more
    shards, numbered by `part`.
    """
    flagged = members.join(
        close_sets.selectExpr("set_id", "false AS loose"), "set_id", "left"
    ).fillna({"loose": True})
    totals = {"group_load": ("sum", "load"), "group_copies": ("sum", "copies")}
    grouped = with_group_totals(
        materialize(flagged), ["hub", "loose"], "set_id", **totals
    )
    partitioned = grouped.selectExpr(
        "set_id",
        "copies",
        "hub",
        "loose",
        "group_copies",
        f"{_shard_assignment_sql('group_load')} AS part",
    )
    return partitioned.selectExpr("*", "xxhash64(hub, loose, part) AS shard")


def _find_neighbour_shards(sharded_nodes: DataFrame) -> DataFrame:
    """Return the shard pairs to compare: the sets of `shard` that are in `node` probe the shard `visited`.

    Within a node, all shards of sets close to the same hub share one self-join id, so they are never
    paired with each other. These ids sort first, which makes them the `visited` side.
    """
    owner_sql = "struct(loose, if(loose, shard, hub) AS id) AS set_id"
    shards = materialize(
        sharded_nodes.selectExpr("node", owner_sql, "shard").distinct()
    )
    pairs = self_join_on_keys(shards.drop("shard").distinct(), ["node"])
    pairs = pairs.join(shards.toDF("node", "set_a", "visited"), ["node", "set_a"])
    return pairs.join(shards.toDF("node", "set_b", "shard"), ["node", "set_b"])[
        "node", "shard", "visited"
    ]


def _route_sets(set_nodes: DataFrame, home_shards: DataFrame) -> DataFrame:
    """Return each set's routes as `shard`, `lane` and `role`. Any two sets are compared in at most one lane."""
    sharded_nodes = set_nodes.join(home_shards, "set_id")
    probes = sharded_nodes.join(
        _find_neighbour_shards(sharded_nodes), ["node", "shard"]
    )
    probes = materialize(
        probes.selectExpr(
            "set_id", "copies", "visited AS shard", "part AS lane"
        ).distinct()
    )
    hosts = home_shards.join(probes["shard", "lane"].distinct(), "shard").filter(
        "lane > 0 OR NOT loose"
    )
    return (
        home_shards.filter("loose")
        .selectExpr("set_id", "copies", "shard", "0L AS lane", f"{_RESIDENT} AS role")
        .union(hosts.selectExpr("set_id", "copies", "shard", "lane", f"{_HOST}"))
        .union(probes.selectExpr("*", f"{_VISITOR}"))
    )


def _entries(
    batches: Iterable[pa.RecordBatch], forest: LshForestConfig
) -> Iterator[_Entry]:
    for chunk in iter_text_chunks(batches):
        shingles, bounds = forest.shingle_sets(chunk["text"])
        routing = (column.to_pylist() for column in chunk.drop_columns("text").columns)
        yield from map(
            _Entry,
            *routing,
            np.split(shingles, bounds[1:-1]),
            forest.labels(shingles, bounds),
        )


def _search_lane(
    entries: Iterable[_Entry], forest: LshForestConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield (set id, connected set id, linked document count) for each set with links in this lane.

    The shard's own sets must come first. They are indexed in memory, while the visitors are streamed.
    """
    by_role = groupby(entries, lambda entry: entry.role)
    indexed = list(next(by_role)[1])
    shard = ForestShard(
        forest,
        [entry.shingles for entry in indexed],
        [entry.labels for entry in indexed],
    )
    ids, copies = np.array([(entry.set_id, entry.copies) for entry in indexed]).T
    link_counts = np.zeros(len(indexed), np.int64)
    roots = np.arange(len(indexed))

    def search_and_link(entry: _Entry, among: int) -> np.ndarray:
        matches = shard.search(entry.shingles, entry.labels, among)
        link_counts[matches] += entry.copies
        merge_mask = np.zeros(len(indexed), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
        return matches

    for index, resident in enumerate(indexed if indexed[0].role == _RESIDENT else []):
        if len(matches := search_and_link(resident, index)):
            link_counts[index], roots[index] = copies[matches].sum(), roots[matches[0]]
    for visitor in (entry for _, visitors in by_role for entry in visitors):
        if len(matches := search_and_link(visitor, len(indexed))):
            yield visitor.set_id, ids[matches[0]], copies[matches].sum()
    has_links = link_counts > 0
    yield from zip(ids[has_links], ids[roots[has_links]], link_counts[has_links])


def _by_lanes(
    docs: DataFrame,
    routes: DataFrame,
    forest: LshForestConfig,
    work: Callable[[Iterator[_Entry]], Iterable[tuple]],
    *names: str,
) -> DataFrame:
    """Shuffle the texts according to `routes`, apply `work` to each lane, and return its rows of integers."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lanes = groupby(
            _entries(batches, forest), lambda entry: (entry.shard, entry.lane)
        )
        for rows in batched(
            (row for _, lane in lanes for row in work(lane)), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(np.array(rows, np.int64).T), list(names))

    sort_columns = ["shard", "lane", "role", "set_id"]
    routed = routes.join(docs.toDF("set_id", "text"), "set_id").select(
        *sort_columns, "copies", "text"
    )
    partitioned = repartition_across_tasks(
        routed, "shard", "lane"
    ).sortWithinPartitions(sort_columns)
    return partitioned.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in names)
    )


def _get_set_texts(sets: DataFrame, docs: DataFrame) -> DataFrame:
    return try_prefilter_by_keys(docs, sets.selectExpr("set_id AS doc_id"), "doc_id")


def _find_sets_near_hubs(
    docs: DataFrame,
    members: DataFrame,
    forest: LshForestConfig,
    is_close: _SimilarityPredicate,
) -> DataFrame:
    """Return the `set_id` of each set in a large family that is close to its hub, using one comparison per set."""
    families = members.groupBy("hub").agg(expr("sum(load) AS family_load"))
    large_families, family_count = materialize_with_count(
        families.filter(f"family_load > {SHARD_SHINGLES}")
    )
    if not family_count:
        return large_families.selectExpr("hub AS set_id")

    def compare_with_hub(lane: Iterator[_Entry]) -> Iterator[tuple[int]]:
        hub = next(lane)
        for entry in lane:
            intersection = np.intersect1d(
                hub.shingles, entry.shingles, assume_unique=True
            )
            if is_close(len(hub.shingles), len(entry.shingles), len(intersection)):
                yield (entry.set_id,)

    probes = broadcast_or_salted_join(
        members, large_families, family_count, "hub", "set_id"
    )
    probes = probes.selectExpr(
        "set_id",
        "copies",
        "hub AS shard",
        f"{_shard_assignment_sql('family_load')} AS lane",
    )
    hubs = probes.selectExpr(
        "shard AS set_id", "1L AS copies", "shard", "lane", f"{_HOST} AS role"
    ).distinct()
    routes = hubs.union(probes.selectExpr("*", f"{_VISITOR}"))
    return _by_lanes(
        _get_set_texts(routes, docs), routes, forest, compare_with_hub, "set_id"
    )


def _find_links(
    docs: DataFrame,
    sets: DataFrame,
    forest: LshForestConfig,
    is_close: _SimilarityPredicate,
) -> DataFrame:
    """Return edges (`set_a`, `set_b`, `links`) spanning the linked sets. Sum `links` per `set_a` for its link count."""
    set_nodes = materialize(_explode_shared_nodes(sets))
    members = materialize(_assign_hubs(set_nodes, sets))
    home_shards = materialize(
        _homes(members, _find_sets_near_hubs(docs, members, forest, is_close))
    )
    search = partial(_search_lane, forest=forest)
    edges = _by_lanes(
        _get_set_texts(home_shards, docs),
        _route_sets(set_nodes, home_shards),
        forest,
        search,
        "set_a",
        "set_b",
        "links",
    )
    return edges.union(
        home_shards.filter("NOT loose").selectExpr(
            "set_id", "hub", "group_copies - copies"
        )
    )


def _assign_classes(
    docs: DataFrame, forest: LshForestConfig, is_close: _SimilarityPredicate
) -> DataFrame:
    docs = deduplicate_by_id(select_id_and_text(docs))
    signatures = materialize(_compute_signatures(docs, forest))
    aggregations = (
        "min(doc_id) AS set_id",
        "count(*) AS copies",
        "first(size) AS size",
        "first(nodes) AS nodes",
    )
    sets = materialize(signatures.groupBy("digest").agg(*map(expr, aggregations)))
    edges = materialize(_find_links(docs, sets, forest, is_close))

    link_counts = edges.groupBy(col("set_a").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    set_classes = sets.join(link_counts, "set_id", "left").join(
        connected_components(edges), "set_id", "left"
    )
    set_classes = set_classes.selectExpr(
        "digest",
        "coalesce(component, set_id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    counts = sets.selectExpr("digest", "copies AS count")
    return salted_join(
        signatures["doc_id", "digest"], set_classes, "digest", "doc_id", counts=counts
    ).drop("digest")


def compute_similarity_classes(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Self-join the documents by Jaccard similarity and return each one's `doc_id`, `class_id` and `n_links`.

    `n_links` counts the other documents, exact duplicates included, whose similarity meets the threshold.
    A class is a connected component of the links, identified by its smallest id. Whole texts are compared,
    without word normalisation. A text shorter than a shingle is linked only with texts of the same words,
    so null, empty and blank texts form one class. Rows with a null id are dropped, duplicate ids keep
    the greatest text, and other columns are ignored. Empty input returns no rows.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_classes(docs, forest, forest.in_clique)
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `compute_similarity_classes` class, with all its columns.

    Link counts are not needed here, so two sets that are both linked with their hub need not be compared.
    """

    def find_duplicate_ids() -> DataFrame:
        return (
            _assign_classes(docs, forest, forest.is_link)
            .filter("doc_id != class_id")
            .select("doc_id")
        )

    return exclude_documents(
        deduplicate_by_id(docs),
        materialize_with_cleanup(docs.sparkSession, find_duplicate_ids),
    )

"""Deduplication of playlists into distinct item sets.

Every similarity operator compares distinct sets rather than playlists, so a playlist with a million
duplicates costs the same as a unique one. A set's `set_id` is the smallest pid among its playlists.
Set pair tables have the columns `set_a` and `set_b`; a row with `set_a = set_b` represents the pairs
among that set's duplicates. Set pairs are expanded to playlist pairs only when the output requires it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    greatest,
    least,
    sort_array,
    transform,
    xxhash64,
)

from kindred.functions.minhash import signature
from kindred.functions.sets import item_set, list_length, intersection_size
from kindred.plans import joins
from kindred.plans.joins import (
    left_join_sparse,
    broadcast_or_salted_join,
    broadcast_if_small,
    lookup_join,
    semi_join,
    with_side_suffix,
    with_group_totals,
)
from kindred.plans.partitioning import (
    repartition_across_tasks,
    repartition_if_few_files,
    with_column_computed_once,
)
from kindred.plans.scratch import materialize_with_count, materialize_with_metrics
from kindred.settings import MIN_ENTRIES

# Target number of duplicate pids packed into one row when expanding set pairs.
COPIES_PER_BLOCK = 256

# Maximum items per task in a hash join's build side; larger inputs use a sort-merge join, which can spill.
HASH_JOIN_ITEMS = 2_000_000


def eligible(playlists: DataFrame, min_entries: int = MIN_ENTRIES) -> DataFrame:
    """Return the playlists with at least `min_entries` entries, including duplicates and nulls."""
    return playlists.filter(list_length("tracks") >= min_entries)


def _digest_sql(column: str) -> str:
    """Return SQL for a 128-bit digest of an array; 64 bits would collide across billions of sets."""
    return f"struct(xxhash64(0, {column}), xxhash64(1, {column})) AS digest"


def _hash_items(lists: DataFrame) -> DataFrame:
    return lists.withColumn("items", transform("items", lambda item: xxhash64(item)))


def _find_duplicates(digests: DataFrame, row_count: int) -> DataFrame:
    """Return `pid`, `set_id` and `copies` for playlists whose digest is not unique."""
    if row_count > joins.BROADCAST_ROWS:
        with_counts = with_group_totals(
            digests, ["digest"], "pid", set_id=("min", "pid"), copies=("sum", "1")
        )
    else:
        digest_counts = digests.groupBy("digest").agg(
            expr("min(pid) AS set_id"), expr("count(*) AS copies")
        )
        with_counts = digests.join(broadcast(digest_counts), "digest")
    return with_counts.filter("copies > 1").select("pid", "set_id", "copies")


@dataclass(frozen=True)
class DistinctSets:
    """The materialized item sets of a corpus, with the statistics used to choose join strategies.

    Attributes:
        lists: one row per playlist: `pid`, `length` (total entries), `size` and `items` (its sorted
            set), `digest`, and `signature` if requested.
        copied: `pid`, `set_id` and `copies` for playlists whose non-empty set occurs more than once.
        list_count: the row count of `lists`.
        item_count: the sum of `size` over `lists`.
        copied_count: the row count of `copied`.
        most_copies: the size of the largest duplicate group.
        is_hashed: whether `items` contains 64-bit item hashes.
    """

    lists: DataFrame
    copied: DataFrame
    list_count: int
    item_count: int
    copied_count: int
    most_copies: int
    is_hashed: bool = False

    @classmethod
    def of(
        cls, playlists: DataFrame, num_hashes: int = 0, hashed: bool = False
    ) -> "DistinctSets":
        """Build the sets in one scan of `playlists`, adding MinHash signatures of length `num_hashes` if nonzero.

        If `hashed` is true, only item hashes are stored. This does not affect signatures or deduplication.
        """
        lists = (
            repartition_if_few_files(playlists.select("pid", "tracks"), "pid")
            .select(
                "pid",
                list_length("tracks").alias("length"),
                sort_array(item_set("tracks")).alias("items"),
            )
            .selectExpr("*", "size(items) AS size", _digest_sql("items"))
        )
        if num_hashes:
            lists = lists.withColumn(
                "signature", signature(expr("cast(items AS array<string>)"), num_hashes)
            )
        return replace(
            cls._store(_hash_items(lists) if hashed else lists), is_hashed=hashed
        )

    @classmethod
    def of_signatures(cls, signatures: DataFrame) -> "DistinctSets":
        """Deduplicate playlists by signature, for use when their items are unavailable."""
        return cls._store(
            signatures.selectExpr(
                "pid", "signature", "size(signature) AS size", _digest_sql("signature")
            )
        )

    @classmethod
    def _store(cls, lists: DataFrame) -> "DistinctSets":
        lists, metrics = materialize_with_metrics(
            lists, list_count="count(*)", item_count="coalesce(sum(size), 0)"
        )
        return cls._folded(lists, **metrics)

    @classmethod
    def _folded(
        cls, lists: DataFrame, list_count: int, item_count: int
    ) -> "DistinctSets":
        duplicates = _find_duplicates(
            lists.filter("size > 0").select("pid", "digest"), list_count
        )
        duplicates, metrics = materialize_with_metrics(
            duplicates, copied_count="count(*)", most_copies="coalesce(max(copies), 1)"
        )
        return cls(lists, duplicates, list_count, item_count, **metrics)

    def restricted_to(self, pids: DataFrame) -> "DistinctSets":
        """Return the distinct sets of the playlists whose `pid` is in `pids`."""
        return replace(
            self._store(semi_join(self.lists, pids, "pid")), is_hashed=self.is_hashed
        )

    def long_enough(self, min_entries: int = MIN_ENTRIES) -> "DistinctSets":
        """Return the distinct sets of the `eligible` playlists, reusing the materialized sets and signatures."""
        lists = self.lists.filter(f"length >= {min_entries}")
        totals = lists.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
        return replace(self._folded(lists, *totals), is_hashed=self.is_hashed)

    @property
    def playlists(self) -> DataFrame:
        """The materialized sets in the playlist schema: `pid` and `tracks`."""
        return self.lists.selectExpr("pid", "items AS tracks")

    @property
    def hashed(self) -> "DistinctSets":
        """The same sets with 64-bit item hashes and no signatures, making them much cheaper to shuffle and compare."""
        lists = self.lists.drop("signature")
        return replace(
            self, lists=lists if self.is_hashed else _hash_items(lists), is_hashed=True
        )

    @property
    def members(self) -> DataFrame:
        """`lists` with each playlist's `set_id` and `copies`. Empty playlists are never treated as duplicates."""
        return left_join_sparse(
            self.lists, self.copied, self.copied_count, "pid"
        ).selectExpr(
            *self.lists.columns,
            "coalesce(set_id, pid) AS set_id",
            "coalesce(copies, 1) AS copies",
        )

    @property
    def sets(self) -> DataFrame:
        """One row of `members` per distinct non-empty set."""
        return self.members.filter("size > 0 AND pid = set_id").drop(
            "pid", "length", "digest"
        )

    @property
    def self_pairs(self) -> DataFrame:
        """One self-pair per duplicated set, representing the pairs among its playlists."""
        return self.copied.filter("pid = set_id").selectExpr(
            "set_id AS set_a", "set_id AS set_b"
        )

    def per_playlist(self, set_results: DataFrame, how: str = "left") -> DataFrame:
        """Join narrow per-set results to `members` on `set_id`, materializing them first to get their row count."""
        return broadcast_or_salted_join(
            self.members, *materialize_with_count(set_results), "set_id", "pid", how
        )

    def contents(self, side: str) -> DataFrame:
        """Return each set's `size`, `items` and `signature` (if present), suffixed for one side of a pair."""
        return with_side_suffix(
            self.lists.drop("length", "digest").withColumnRenamed("pid", "set_id"), side
        )

    def with_copies(self, pairs: DataFrame, side: str) -> DataFrame:
        """Add `copies_a` or `copies_b`, the number of playlists sharing the set on the given side of each pair."""
        counts = with_side_suffix(
            self.copied.filter("pid = set_id").select("set_id", "copies"), side
        )
        joined = pairs.join(
            broadcast_if_small(counts, self.copied_count), f"set_{side}", "left"
        )
        return joined.fillna(1, [f"copies_{side}"])

    def weigh(self, pairs: DataFrame) -> DataFrame:
        """Add `copies_a`, `copies_b` and `pairs`, the number of playlist pairs each set pair represents."""
        pair_count_sql = "if(set_a = set_b, copies_a * (copies_a - 1) div 2, copies_a * copies_b) AS pairs"
        return self.with_copies(self.with_copies(pairs, "a"), "b").selectExpr(
            "*", pair_count_sql
        )

    def with_holders(self, df: DataFrame, side: str) -> DataFrame:
        """Left join the blocks of duplicate pids for the set on the given side, producing one row per block."""
        block = expr(f"pmod(xxhash64(pid), ceil(copies / {COPIES_PER_BLOCK})) AS block")
        blocks = self.copied.groupBy("set_id", block).agg(
            expr("collect_list(pid) AS holders")
        )
        return df.join(
            broadcast_if_small(with_side_suffix(blocks, side), self.copied_count),
            f"set_{side}",
            "left",
        )

    def playlist_pairs(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Expand set pairs to playlist pairs with `pid_a < pid_b`, keeping the given columns."""
        return (
            expand_to_playlists(
                pairs.select("set_a", "set_b", *columns), a=self, b=self
            )
            .filter("set_a != set_b OR pid_a < pid_b")
            .selectExpr(
                "least(pid_a, pid_b) AS pid_a",
                "greatest(pid_a, pid_b) AS pid_b",
                *columns,
            )
        )


def expand_to_playlists(df: DataFrame, **sets_by_side: DistinctSets) -> DataFrame:
    """Explode the set on each given side (`a` or `b`) to one row per playlist, adding `pid_a` or `pid_b`.

    Duplicates are joined in blocks and exploded only after repartitioning, so that a large
    duplicate group is distributed across tasks instead of causing skew.
    """
    columns = df.columns
    for side, sets in sets_by_side.items():
        df = sets.with_holders(df, side)
    if any(sets.most_copies > COPIES_PER_BLOCK for sets in sets_by_side.values()):
        df = repartition_across_tasks(
            df, *columns, *(f"block_{side}" for side in sets_by_side)
        )
    for side in sets_by_side:
        df = df.selectExpr(
            "*", f"explode(coalesce(holders_{side}, array(set_{side}))) AS pid_{side}"
        )
    return df.select(*columns, *(f"pid_{side}" for side in sets_by_side))


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that `set_a <= set_b`. No other columns are swapped."""
    return pairs.withColumns(
        {"set_a": least("set_a", "set_b"), "set_b": greatest("set_a", "set_b")}
    )


def symmetrize_pairs(
    pairs: DataFrame, swap_columns: Sequence[str], *columns: str
) -> DataFrame:
    """Drop self-pairs and emit the rest in both directions, swapping the `_a` and `_b` values of `swap_columns`."""

    def build_struct_sql(left: str, right: str) -> str:
        return f"struct({', '.join(f'{name}_{left} AS {name}_a, {name}_{right} AS {name}_b' for name in swap_columns)})"

    return pairs.filter("set_a != set_b").selectExpr(
        f"inline(array({build_struct_sql('a', 'b')}, {build_struct_sql('b', 'a')}))",
        *columns,
    )


def score(pairs: DataFrame) -> DataFrame:
    """Add the intersection size (`shared`), union size (`combined`) and `jaccard` of `items_a` and `items_b`."""
    return (
        with_column_computed_once(
            pairs, "shared", intersection_size("items_a", "items_b")
        )
        .selectExpr("*", "size(items_a) + size(items_b) - shared AS combined")
        .selectExpr("*", "if(combined = 0, 0D, shared / combined) AS jaccard")
    )


def filter_by_threshold(
    scored_pairs: DataFrame, threshold: float, inclusive: bool = True
) -> DataFrame:
    """Keep rows whose unrounded `jaccard` is at least `threshold`, or strictly greater if not `inclusive`."""
    return scored_pairs.filter(
        f"jaccard {'>=' if inclusive else '>'} {float(threshold)!r}D"
    )


def with_set_contents(
    pairs: DataFrame,
    sets_a: DistinctSets,
    sets_b: DistinctSets,
    pair_count: int | None = None,
) -> DataFrame:
    """Join the `contents` of both sets to each set pair. Pass `pair_count` if `pairs` is already materialized."""
    if pair_count is None:
        pairs, pair_count = materialize_with_count(pairs)
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_hash_join = (
        max(sets_a.item_count, sets_b.item_count) <= num_partitions * HASH_JOIN_ITEMS
    )
    lookup_tables = {"set_a": sets_a.contents("a"), "set_b": sets_b.contents("b")}
    return lookup_join(
        pairs,
        pair_count,
        lookup_tables,
        strategy="shuffle_hash" if fits_hash_join else "merge",
    )


def verify(
    candidates: DataFrame, sets_a: DistinctSets, sets_b: DistinctSets, threshold: float
) -> DataFrame:
    """Compute the exact Jaccard similarity of candidate set pairs and keep those at or above `threshold`."""
    return filter_by_threshold(
        score(with_set_contents(candidates, sets_a, sets_b)), threshold
    )

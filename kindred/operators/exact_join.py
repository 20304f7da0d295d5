"""Exact Jaccard similarity joins that prune most pairs with prefix filtering.

Items are sorted in a global order of ascending frequency. Two sets can only reach the threshold if
their prefixes in that order overlap, so only prefix items are joined and the most frequent items are
skipped (Bayardo, Ma and Srikant, WWW 2007; Xiao, Wang, Lin and Yu, WWW 2008). Within the join, length
and positional filters and, for frequent items, a bitmap filter discard false positives before they
are shuffled (Sandes, Teodoro and Melo, 2020). These filters run on hashed items and produce no false
negatives; the remaining candidates are verified on their full sets. Counting item frequencies also
detects hash collisions. If there are none, the sets are losslessly encoded as hashes for the shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kindred.operators.blocking import BlockingStrategy
from kindred.operators.distinct_sets import (
    DistinctSets,
    filter_by_threshold,
    expand_to_playlists,
    score,
    verify,
    with_set_contents,
)
from kindred.plans import joins, partitioning
from kindred.plans.joins import (
    lookup_join,
    fits_broadcast,
    probe_join,
    prefilter_by_keys,
    with_side_suffix,
)
from kindred.plans.scratch import materialize_with_count, materialize_with_metrics
from kindred.settings import THRESHOLD

# Minimum frequency for an item to be ranked. Rarer items produce too few join matches to be worth it.
RANKED_FROM = 8

# Maximum bitmap size per set, in 64-bit words.
BITMAP_WORDS = 8

# One bitmap word costs about as many shuffle bytes as matching this many postings of an item.
POSTINGS_PER_WORD = 4

# Every bound is relaxed by this factor so that floating-point error cannot drop a valid pair.
ROUNDING_SLACK = 1 - 1e-12

# The frequency sketch uses one byte per cell and is built in pages. Counts are quantized to log-scale levels.
_CELLS_PER_TOKEN = 8
_BLOCK_CELLS = 1 << 8
_PAGE_CELLS = 1 << 16
_LEVELS_PER_DOUBLING = 8

_TOKEN_SQL = "xxhash64(item)"


def _tokenize_sets(sets: DataFrame, held: int = 0) -> DataFrame:
    items = sets.selectExpr("explode(items) AS item")
    return items.selectExpr(
        f"{_TOKEN_SQL} AS token", "xxhash64(1, item) AS witness", f"{held} AS held"
    )


def _count_tokens(*token_dfs: DataFrame) -> DataFrame:
    """Return each `token` with its frequency (`count`) and whether a second hash reveals a collision (`ambiguous`)."""
    tokens = reduce(DataFrame.union, token_dfs)
    return tokens.groupBy("token").agg(
        expr("sum(held) AS count"), expr("min(witness) < max(witness) AS ambiguous")
    )


def _encode_items(sets: DataFrame) -> DataFrame:
    return sets.withColumn("items", expr(f"transform(items, item -> {_TOKEN_SQL})"))


def encode_if_collision_free(*tables: DataFrame) -> tuple[DataFrame, ...]:
    """Hash-encode the `items` of materialized tables, or return them unchanged if any hashes collide across them."""
    is_collision_free = (
        _count_tokens(*map(_tokenize_sets, tables)).filter("ambiguous").isEmpty()
    )
    return tuple(map(_encode_items, tables)) if is_collision_free else tables


def verify_corpus_pairs(
    candidates: DataFrame,
    corpus: DistinctSets,
    threshold: float,
    encoded_corpus: DistinctSets | None = None,
) -> DataFrame:
    """Verify candidate pairs from a single corpus like `verify`, but without returning their items.

    Each pair shuffles one set. When pairs outnumber playlists, it is therefore cheaper to check for hash
    collisions first and shuffle the hashes instead. The scores are the same either way.
    Callers that have already run the collision check can pass `encoded_corpus`.
    """
    candidates, candidate_count = materialize_with_count(candidates)
    if encoded_corpus is not None:
        corpus = encoded_corpus
    elif candidate_count > corpus.list_count:
        corpus = replace(corpus, lists=encode_if_collision_free(corpus.lists)[0])
    return filter_by_threshold(
        score(with_set_contents(candidates, corpus, corpus, candidate_count)), threshold
    ).drop("items_a", "items_b")


def _sketch_cell_indices(
    base_index: np.ndarray, hash_bits: np.ndarray
) -> list[np.ndarray]:
    """Return three cells per token within one block. A rare token is overestimated only if all three collide."""
    return [
        base_index,
        base_index ^ hash_bits % _BLOCK_CELLS,
        base_index ^ hash_bits // _BLOCK_CELLS % _BLOCK_CELLS,
    ]


def _build_frequency_sketch(counts: DataFrame, num_tokens: int) -> np.ndarray:
    """Build a broadcastable sketch for `num_tokens` tokens. Each cell stores the maximum level hashed to it."""
    num_blocks = -(
        -min(_CELLS_PER_TOKEN * num_tokens, joins.BROADCAST_BYTES) // _BLOCK_CELLS
    )
    sketch = np.zeros(num_blocks * _BLOCK_CELLS, np.uint8)

    def build_page(rows: pa.Table) -> pa.Table:
        page = np.zeros(_PAGE_CELLS, np.uint8)
        packed = rows["packed"].to_numpy()
        for cell in _sketch_cell_indices(packed >> 24, packed >> 8):
            np.maximum.at(page, cell, packed.astype(np.uint8))
        return pa.table({"start": rows["start"][:1], "page": [page.tobytes()]})

    cell_sql = f"pmod(token, {len(sketch)})"
    level_sql = (
        f"int(least(round({_LEVELS_PER_DOUBLING} * log2(greatest(count, 1))), 255))"
    )
    # Pack the token's first cell offset in its page, the 16 bits selecting its other cells, and its level into one integer.
    packed_sql = f"shiftleft({cell_sql} % {_PAGE_CELLS}, 24) | shiftleft(shiftrightunsigned(token, 48), 8) | {level_sql} AS packed"
    pages = counts.selectExpr(
        f"{cell_sql} - {cell_sql} % {_PAGE_CELLS} AS start", packed_sql
    ).groupBy("start")
    for start, page in pages.applyInArrow(
        build_page, "start bigint, page binary"
    ).collect():
        sketch[start : start + _PAGE_CELLS] = np.frombuffer(page, np.uint8)[
            : len(sketch) - start
        ]
    return sketch


def _estimate_frequencies(sketch: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    min_levels = np.minimum.reduce(
        [
            sketch[cell]
            for cell in _sketch_cell_indices(tokens % len(sketch), tokens >> 48)
        ]
    )
    return (
        np.exp2(np.arange(256) / _LEVELS_PER_DOUBLING)
        .round()
        .astype(np.int64)[min_levels]
    )


def _lookup_exact_frequencies(
    known_tokens: np.ndarray, counts: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    frequencies = np.zeros(len(tokens), np.int64)
    _, token_indices, known_indices = np.intersect1d(
        tokens, known_tokens, assume_unique=True, return_indices=True
    )
    frequencies[token_indices] = counts[known_indices]
    return frequencies


class ItemFrequencyOrder:
    """Global ordering of a corpus's items, as `token` hashes, by ascending frequency.

    The frequency table is broadcast, or replaced by a bounded-size sketch if it is too large, and each task
    sorts its sets locally. The sketch may overestimate the frequency of a rare item. This adds join matches
    but never drops a pair, since any ordering is correct as long as all sets share it. Items in `queries`
    do not contribute to the frequencies, but can also be encoded with `coded`. Items that appear in no
    query cannot be part of an overlap, so they need not be counted.
    """

    def __init__(self, corpus: DistinctSets, queries: DistinctSets | None = None):
        spark = corpus.lists.sparkSession
        self._queries = None if queries is corpus else queries
        query_token_dfs = [_tokenize_sets(self._queries.lists)] if self._queries else []
        counts = _count_tokens(
            self.asked_for(_tokenize_sets(corpus.lists, held=1)), *query_token_dfs
        )
        counts = counts.filter(f"count >= {RANKED_FROM} OR ambiguous")
        mean_size = corpus.item_count // max(corpus.list_count, 1)
        self.words = min(BITMAP_WORDS, mean_size // 8 + 1)
        # Copies of a bitmap sent to the same task compress well, so at low parallelism bitmaps pay off for rare items too.
        self._rare_below = (
            POSTINGS_PER_WORD
            * self.words
            * min(1, partitioning.parallelism(spark) / max(mean_size, 1))
        )
        if not fits_broadcast(ranked_count := corpus.item_count // RANKED_FROM):
            counts, metrics = materialize_with_metrics(
                counts, ranked="count(*)", ambiguous="bool_or(ambiguous)"
            )
            ranked_count = metrics["ranked"]
            self._ambiguous = metrics["ambiguous"]
        self.crowded = self.counts = counts.drop("ambiguous")
        self._copy = self._levels = None
        if fits_broadcast(ranked_count):
            local_counts = counts.toArrow().sort_by("token")
            local_counts, self._ambiguous = (
                local_counts.drop_columns("ambiguous"),
                pc.any(local_counts["ambiguous"]).as_py(),
            )
            self._copy = spark.sparkContext.broadcast(
                (local_counts["token"].to_numpy(), local_counts["count"].to_numpy())
            )
            self.crowded = spark.createDataFrame(
                local_counts.filter(pc.field("count") > joins.BLOCK_ROWS)
            )
        else:
            self._levels = spark.sparkContext.broadcast(
                _build_frequency_sketch(self.counts, ranked_count)
            )

    def asked_for(self, df: DataFrame) -> DataFrame:
        """Filter out most rows whose `token` appears in no query. Does nothing if there are no queries."""
        if self._queries is None:
            return df
        return prefilter_by_keys(
            df,
            _tokenize_sets(self._queries.lists).select("token"),
            self._queries.item_count,
        )

    def coded(self, sets: DistinctSets) -> DistinctSets:
        """Hash-encode the items of the corpus or queries, or return them unchanged if any hashes collide."""
        return (
            sets if self._ambiguous else replace(sets, lists=_encode_items(sets.lists))
        )

    def decode(self, df: DataFrame, corpus: DistinctSets) -> DataFrame:
        """Replace each row's `code` and `holder` (the ID of an encoded set containing it) with the original `item`."""
        if self._ambiguous:
            return df.withColumn("item", col("code")).drop("holder", "code")
        df, row_count = materialize_with_count(df)
        source_sets = prefilter_by_keys(
            corpus.lists.selectExpr("pid AS holder", "items"),
            df.select("holder"),
            corpus.list_count,
        )
        items = source_sets.selectExpr("holder", "explode(items) AS item")
        items = items.selectExpr(
            f"struct(holder, {_TOKEN_SQL} AS code) AS origin", "item"
        )
        keyed_df = df.selectExpr(
            "* EXCEPT (holder, code)", "struct(holder, code) AS origin"
        )
        return lookup_join(keyed_df, row_count, {"origin": items}).drop("origin")

    def entries(
        self,
        sets: DataFrame,
        min_suffix_ratio: float = 0,
        skip_bitmap_min_size: float = math.inf,
    ) -> DataFrame:
        """Return one row per set item, with the set's `size`, its bitmap and the suffix length from that item (`rest`).

        Items with `rest < min_suffix_ratio * size` are omitted. In sets of at least `skip_bitmap_min_size` items,
        the bitmap is null for items so rare that it would cost more to shuffle than their join matches.
        """
        return self._entries(sets, min_suffix_ratio, skip_bitmap_min_size).drop(
            "frequency"
        )

    def narrow_entries(self, sets: DataFrame) -> DataFrame:
        """Return all `entries` with the item's ranking `frequency` instead of the bitmap."""
        return self._entries(sets, 0).select(
            "set_id", "size", "rest", "token", "frequency"
        )

    def _entries(
        self,
        sets: DataFrame,
        min_suffix_ratio: float,
        skip_bitmap_min_size: float = math.inf,
    ) -> DataFrame:
        counts_bc = self._copy
        sketch_bc = self._levels
        num_words = self.words
        min_bitmap_frequency = self._rare_below

        def get_frequencies(tokens: np.ndarray) -> np.ndarray:
            return (
                _lookup_exact_frequencies(*counts_bc.value, tokens)
                if counts_bc
                else _estimate_frequencies(sketch_bc.value, tokens)
            )

        def generate_prefix_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens = batch["tokens"].flatten().to_numpy()
                sizes = batch["size"].to_numpy()
                set_indices = np.repeat(np.arange(len(batch)), sizes)
                tokens, frequencies = _sort_by_frequency(
                    tokens, set_indices, get_frequencies
                )
                suffix_lengths = (
                    np.cumsum(sizes)[set_indices] - np.arange(len(tokens))
                ).astype(np.int32)
                in_prefix = suffix_lengths >= min_suffix_ratio * sizes[set_indices]
                bitmaps = _build_bitmaps(tokens, set_indices, len(batch), num_words)
                posting_counts = np.maximum(frequencies[in_prefix], RANKED_FROM // 2)
                skip_bitmap = (posting_counts < min_bitmap_frequency) & (
                    sizes[set_indices[in_prefix]] >= skip_bitmap_min_size
                )
                yield pa.record_batch(
                    {
                        "set_id": batch["set_id"].take(set_indices[in_prefix]),
                        "size": sizes[set_indices[in_prefix]],
                        "rest": suffix_lengths[in_prefix],
                        "token": tokens[in_prefix],
                        "frequency": frequencies[in_prefix],
                        **{
                            f"bits{word}": pa.array(
                                bitmaps[set_indices[in_prefix], word], mask=skip_bitmap
                            )
                            for word in range(num_words)
                        },
                    }
                )

        schema = f"set_id {sets.schema['set_id'].dataType.simpleString()}, size int, rest int, token bigint"
        schema += ", frequency bigint" + "".join(
            f", bits{word} bigint" for word in range(num_words)
        )
        hashed = sets.selectExpr(
            "set_id", "size", f"transform(items, item -> {_TOKEN_SQL}) AS tokens"
        )
        return hashed.mapInArrow(generate_prefix_entries, schema)


def filter_by_overlap_bound(
    joined_entries: DataFrame, min_overlap_sql: str, min_suffix_sql: str, num_words: int
) -> DataFrame:
    """Return the distinct set pairs in `joined_entries` whose overlap may reach `min_overlap_sql`.

    Fewer than `min_suffix_sql` shared items can lie beyond the prefix of either set, so all others must appear
    as join matches. Both bounds are SQL expressions over the pair. A smaller `min_suffix_sql` joins a few more
    items but leaves far fewer pairs to score (Wang, Li and Feng, SIGMOD 2012). A null bitmap prunes nothing.
    """
    hamming_sql = (
        " + ".join(
            f"bit_count(bits{word}_a ^ bits{word}_b)" for word in range(num_words)
        )
        or "0"
    )
    return (
        joined_entries.filter(
            f"least(size_a, size_b) >= {min_overlap_sql} AND least(rest_a, rest_b) >= {min_suffix_sql}"
            f" AND coalesce({hamming_sql}, 0) <= size_a + size_b - 2 * ({min_overlap_sql})"
        )
        .groupBy(
            "set_a",
            "set_b",
            expr(f"ceil({min_overlap_sql}) - ceil({min_suffix_sql}) + 1 AS evidence"),
        )
        .count()
        .filter("count >= evidence")
        .select("set_a", "set_b")
    )


class PrefixBounds:
    """Prefix filter bounds for a threshold t: sets of sizes a and b need an overlap of (a + b) * t / (1 + t).

    The lower the threshold, the more it pays to require multiple prefix matches.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._overlap = threshold * ROUNDING_SLACK / (1 + threshold * ROUNDING_SLACK)
        self._unseen = 1 - (1 - threshold) ** 2 / 2
        self.least_rest = threshold * self._unseen * ROUNDING_SLACK**2
        # Sets of at least this size need multiple prefix matches, so one chance match does not produce a candidate.
        prefix_extension = threshold * (1 - self._unseen)
        self.meets_twice_from = 1 / prefix_extension if prefix_extension else math.inf
        # The smaller set of a pair can use an even shorter prefix.
        self.active = (
            f"rest >= {2 * self._overlap * self._unseen * ROUNDING_SLACK!r}D * size"
        )

    def candidates(self, joined_entries: DataFrame, num_words: int = 0) -> DataFrame:
        """Return the distinct set pairs in `joined_entries` that may still reach the threshold."""
        min_overlap_sql = f"{self._overlap!r}D * (size_a + size_b)"
        return filter_by_overlap_bound(
            joined_entries,
            min_overlap_sql,
            f"{self._unseen!r}D * ({min_overlap_sql})",
            num_words,
        )


class PrefixFilterBlocking(BlockingStrategy):
    """Blocking on each set's rarest items in a corpus. Every pair that reaches the threshold becomes a candidate."""

    keys = ("token",)

    def __init__(
        self,
        corpus: DistinctSets,
        threshold: float,
        queries: DistinctSets | None = None,
        order: ItemFrequencyOrder | None = None,
    ):
        self.bounds = PrefixBounds(threshold)
        self.order, self.active = (
            order or ItemFrequencyOrder(corpus, queries),
            self.bounds.active,
        )

    def most_entries(self, sets: DistinctSets) -> int:
        return sets.item_count

    def key_counts(self) -> DataFrame:
        return self.order.crowded

    def coded(self, corpus: DistinctSets) -> DistinctSets:
        return self.order.coded(corpus)

    def entries(self, sets: DataFrame) -> DataFrame:
        return self.order.entries(
            sets, self.bounds.least_rest, self.bounds.meets_twice_from
        )

    def candidates(self, joined_entries: DataFrame) -> DataFrame:
        return self.bounds.candidates(joined_entries, self.order.words)


def _sort_by_frequency(
    tokens: np.ndarray, set_indices: np.ndarray, get_frequencies: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each set's tokens by frequency, then by value, and return them with their frequencies."""
    vocabulary, codes = np.unique(tokens, return_inverse=True)
    frequencies = get_frequencies(vocabulary)
    frequency_order = np.argsort(frequencies, kind="stable")
    sorted_codes = frequency_order[
        np.sort(set_indices << 32 | np.argsort(frequency_order)[codes]) & 0xFFFFFFFF
    ]
    return vocabulary[sorted_codes], frequencies[sorted_codes]


def _build_bitmaps(
    tokens: np.ndarray, set_indices: np.ndarray, sets: int, num_words: int
) -> np.ndarray:
    """Build a bitmap per set, one bit per token. Hamming distance is a lower bound on the symmetric difference size."""
    bits = np.zeros((sets, 64 * num_words), bool)
    bits[set_indices, tokens % (64 * num_words)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def find_exact_set_pairs(
    corpus: DistinctSets,
    threshold: float = THRESHOLD,
    order: ItemFrequencyOrder | None = None,
) -> DataFrame:
    """Return all set pairs in a corpus that reach the threshold, with their scores and the contents of both sets.

    The items may be hash-encoded. Callers that need to `decode` them should pass their own `order`.
    """
    blocking = PrefixFilterBlocking(corpus, threshold, order=order)
    sets = blocking.coded(corpus)
    return verify(
        blocking.pairs(corpus).union(corpus.self_pairs), sets, sets, threshold
    )


def find_exact_set_matches(
    queries: DistinctSets, corpus: DistinctSets, threshold: float = THRESHOLD
) -> DataFrame:
    """Return all pairs of a query set (`set_a`) and a corpus set (`set_b`) whose score reaches the threshold."""
    blocking = PrefixFilterBlocking(corpus, threshold, queries)
    return verify(
        blocking.matches(queries, corpus),
        *map(blocking.order.coded, (queries, corpus)),
        threshold,
    )


def find_exact_pairs(corpus: DistinctSets, threshold: float = THRESHOLD) -> DataFrame:
    """Return all playlist pairs `pid_a < pid_b` whose `jaccard` reaches the threshold."""
    return corpus.playlist_pairs(find_exact_set_pairs(corpus, threshold), "jaccard")


def find_containment_pairs(
    corpus: DistinctSets, min_containment: float = 0.9
) -> DataFrame:
    """Return playlist pairs where the larger set (`pid_b`) contains at least `min_containment` of the smaller (`pid_a`).

    The other columns are `shared`, `containment` and `jaccard`. Only the rarest items of the smaller
    set are joined, regardless of the size of the larger one.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"the share must be above 0 and at most 1, not {min_containment}"
        )
    order = ItemFrequencyOrder(corpus)
    overlap_ratio = min_containment * ROUNDING_SLACK
    suffix_ratio = 0.9 * min_containment
    prefix_entries = with_side_suffix(
        order.entries(corpus.sets, suffix_ratio * ROUNDING_SLACK), "a", ["token"]
    )
    joined_entries = probe_join(
        prefix_entries,
        with_side_suffix(order.entries(corpus.sets), "b", ["token"]),
        ["token"],
        corpus.item_count,
    )
    size_filtered = joined_entries.filter("size_a < size_b")
    candidates = filter_by_overlap_bound(
        size_filtered,
        f"{overlap_ratio!r}D * size_a",
        f"{suffix_ratio!r}D * size_a",
        order.words,
    )
    scored = verify(candidates, order.coded(corpus), order.coded(corpus), threshold=0)
    scored = scored.selectExpr(
        "set_a", "set_b", "shared", "shared / size_a AS containment", "jaccard"
    )
    return expand_to_playlists(
        scored.filter(col("containment") >= min_containment), a=corpus, b=corpus
    ).drop("set_a", "set_b")

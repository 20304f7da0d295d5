"""Factorization for skewed anchors, which have too many blocks for one reference (e.g. from boilerplate text).

The blocks are hashed into buckets (`piece`), and each bucket is factorized against a replica of the anchor's
earliest blocks. A window found in those blocks has its first occurrence there, so it is fully resolved.
Windows remain unresolved where documents diverge from the common text. These are split into new blocks,
anchored on n-grams absent from the earliest blocks. Equal windows still get equal anchors, but the hot key
is split up. If a new anchor is also skewed, the step repeats with longer n-grams. Once an n-gram spans
a whole window, all blocks of an anchor are identical and no window remains unresolved.
"""

from collections import deque
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from kindred.llm import block_index
from kindred.llm.arrays import SpanHashes, mix
from kindred.llm.block_index import (
    get_anchor_length,
    blocks_to_factors,
    factorize_contested_blocks,
    split_into_blocks,
    extract_span_texts,
    classify_blocks,
)
from kindred.llm.relative_lz import Block, ReferenceIndex
from kindred.llm.words import TokenizedTexts
from kindred.plans.joins import broadcast_or_salted_join, salted_join
from kindred.plans.ranking import top_per_group
from kindred.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Number of a skewed anchor's earliest blocks to use as the reference for all of its buckets.
EARLIEST_BLOCKS = 128

# Factor rows populate only the first three columns; new block rows populate all of them.
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "length": pa.int32()}
    | {"anchor": pa.int64(), "digest": pa.int64(), "text": pa.binary()}
)


def _blocks_to_rows(blocks: pa.Table) -> list[tuple[int, int, Block]]:
    words = (tuple(text.split()) for text in blocks["text"].to_pylist())
    return list(zip(blocks["doc_id"].to_pylist(), blocks["start"].to_pylist(), words))


def _factorize_blocks(
    blocks: pa.Table, earliest: pa.Table, window: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the long factors and the positions of unresolved windows. `blocks` must be sorted by `doc_id`.

    A window that appears in `earliest` only within the block's own document is not a factor, but is still resolved.
    """
    pending = deque(sorted(_blocks_to_rows(earliest)))
    full_reference = ReferenceIndex(window)
    earlier_reference = ReferenceIndex(window)
    for _, _, block in pending:
        full_reference.add(block)
    last_doc_id = pending[-1][0]
    factors = []
    is_unresolved = []
    for doc_id, start, block in _blocks_to_rows(blocks):
        resolved_spans = duplicate_spans = list(full_reference.factors(block))
        if doc_id <= last_doc_id:
            while pending[0][0] < doc_id:
                earlier_reference.add(pending.popleft()[2])
            duplicate_spans = earlier_reference.factors(block)
        factors += (
            {
                "doc_id": doc_id,
                "start": start + span_start,
                "length": span_end - span_start,
            }
            for span_start, span_end in duplicate_spans
        )
        is_unresolved.append(np.arange(len(block)) <= len(block) - window)
        for span_start, span_end in resolved_spans:
            is_unresolved[-1][span_start : span_end - window + 1] = False
    return pa.Table.from_pylist(factors, _RESULT_SCHEMA), np.flatnonzero(
        np.concatenate(is_unresolved)
    )


def _reanchor_windows(
    blocks: pa.Table,
    earliest: pa.Table,
    positions: np.ndarray,
    window: int,
    ngram_size: int,
) -> pa.Table:
    """Regroup the windows at `positions` into new blocks, anchored where possible on n-grams absent from `earliest`."""
    words = TokenizedTexts(blocks["text"].combine_chunks())
    span_hashes = SpanHashes(words.hashes())
    ngram_hashes = span_hashes.of(
        np.arange(len(words.starts) - ngram_size + 1), ngram_size
    )
    is_common = np.isin(
        ngram_hashes,
        TokenizedTexts(earliest["text"].combine_chunks()).ngrams(ngram_size)[0],
    )
    starts, lengths, anchors = split_into_blocks(
        ngram_hashes >> 1 | is_common.astype(np.uint64) << 63,
        ngram_size,
        positions,
        window,
    )
    parent_indices = np.searchsorted(words.bounds, starts, "right") - 1
    parents = blocks.drop_columns("text").take(parent_indices)
    columns = [
        parents["doc_id"],
        parents["start"].to_numpy() + starts - words.bounds[parent_indices],
        lengths,
        mix(anchors.view(np.uint64)).view(np.int64) ^ parents["anchor"].to_numpy(),
        span_hashes.of(starts, lengths).view(np.int64),
        extract_span_texts(words, starts, lengths),
    ]
    return pa.table(columns, _RESULT_SCHEMA.names).cast(_RESULT_SCHEMA)


def factorize_against_earliest(
    blocks: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Factorize skewed blocks against their anchor's earliest blocks. Return factors (null `anchor`) and new blocks."""

    def factorize_bucket(bucket: pa.Table, earliest: pa.Table) -> pa.Table:
        if not len(bucket):
            return _RESULT_SCHEMA.empty_table()
        bucket = bucket.sort_by("doc_id")
        factors, positions = _factorize_blocks(bucket, earliest, window)
        new_blocks = (
            [_reanchor_windows(bucket, earliest, positions, window, ngram_size)]
            if len(positions)
            else []
        )
        return pa.concat_tables([factors, *new_blocks])

    num_buckets = expr(f"ceil(count(*) / {block_index.REFERENCE_BLOCKS}) AS pieces")
    bucket_counts, anchor_count = materialize_with_count(
        blocks.groupBy("anchor").agg(num_buckets)
    )
    bucketed = broadcast_or_salted_join(
        blocks, bucket_counts, anchor_count, "anchor", "doc_id, start"
    )
    bucketed = bucketed.selectExpr(
        *blocks.columns, "pmod(xxhash64(doc_id, start), pieces) AS piece"
    )
    earliest = materialize(
        top_per_group(blocks, ["anchor"], ["doc_id", "start"], EARLIEST_BLOCKS).drop(
            "rank"
        )
    )
    all_buckets = bucket_counts.selectExpr(
        "anchor", "explode(sequence(0, pieces - 1)) AS piece"
    )
    replicas = salted_join(
        all_buckets,
        earliest,
        "anchor",
        "piece",
        counts=bucket_counts.toDF("anchor", "count"),
    )
    cogrouped = bucketed.groupBy("anchor", "piece").cogroup(
        replicas.groupBy("anchor", "piece")
    )
    return cogrouped.applyInArrow(factorize_bucket, from_arrow_schema(_RESULT_SCHEMA))


def factorize_skewed_blocks(blocks: DataFrame, window: int) -> DataFrame:
    """Return the long factors (`doc_id`, `start`, `end`) of skewed blocks (`anchor`, `doc_id`, `start`, `text`)."""
    blocks = materialize(blocks)
    ngram_size = get_anchor_length(window)
    factors = []
    while True:
        factorized = materialize(factorize_against_earliest(blocks, window, ngram_size))
        metrics = {
            kind: f"bool_or(kind = '{kind}')" for kind in ("contested", "crowded")
        }
        new_blocks, has_kind = materialize_with_metrics(
            classify_blocks(factorized.where("anchor IS NOT NULL")), **metrics
        )
        factors += [
            blocks_to_factors(factorized.where("anchor IS NULL")),
            blocks_to_factors(new_blocks.where("kind = 'copy'")),
        ]
        if has_kind["contested"]:
            factors.append(
                factorize_contested_blocks(
                    new_blocks.where("kind = 'contested'"), window
                )
            )
        if not has_kind["crowded"]:
            return reduce(DataFrame.union, factors)
        blocks = new_blocks.where("kind = 'crowded'").select(blocks.columns)
        ngram_size = min(window, 2 * ngram_size)

"""Block index of a corpus for relative Lempel-Ziv factorization.

A window's anchor is the smallest hash of its word n-grams (its minimizer), and a block is the text of
consecutive windows with the same anchor. Equal windows have equal anchors, so factorizing each block against
the earlier blocks with the same anchor finds every match that factorizing against all earlier text would.

The index stores only hashes and offsets. Text is fetched only for blocks that share their anchor with other
blocks. An exact duplicate of an earlier block is a single factor, so its text is not fetched either.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.llm.arrays import SpanHashes, concat_ranges
from kindred.llm.documents import prepare_for_python_tasks
from kindred.llm.relative_lz import ReferenceIndex
from kindred.llm.words import TokenizedTexts, iter_text_chunks
from kindred.plans.joins import broadcast_if_small, repartition_salted
from kindred.plans.partitioning import repartition_across_tasks

# Maximum number of blocks per reference. An anchor with more is treated as skewed (kind `crowded`).
REFERENCE_BLOCKS = 500

_ROWS_PER_BATCH = 10_000


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def get_anchor_length(window: int) -> int:
    """Return the anchor length in words. Longer anchors match by chance less often but produce more, shorter blocks."""
    return max(1, window // 3)


def split_into_blocks(
    ngram_hashes: np.ndarray, ngram_size: int, positions: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Group the windows at the sorted `positions` into blocks and return their starts, lengths and anchors.

    `ngram_hashes[i]` is the hash of the `ngram_size` words starting at word `i`.
    """
    ngrams_per_window = window - ngram_size + 1
    anchors = _sliding_window_min(ngram_hashes, ngrams_per_window)[positions]
    boundaries = np.flatnonzero(
        np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(positions) > 1))
    )
    # The anchor never changes in periodic text, so also cap each block at `ngrams_per_window` windows.
    first_indices = np.flatnonzero(
        concat_ranges(0, np.diff(boundaries, append=len(positions))) % ngrams_per_window
        == 0
    )
    return (
        positions[first_indices],
        np.diff(first_indices, append=len(positions)) + window - 1,
        anchors[first_indices].view(np.int64),
    )


def extract_span_texts(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract the bytes of the word spans with the given starts and lengths."""
    data = words.data.tobytes()
    byte_starts = words.starts[starts]
    byte_ends = words.ends[starts + lengths - 1]
    return pa.array(
        [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ],
        pa.binary(),
    )


def block_index(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per block: `doc_id`, `start` and `length` in words, `anchor`, and a `digest` of its words."""
    ngram_size = get_anchor_length(window)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            positions = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
            )
            if not len(positions):
                continue
            span_hashes = SpanHashes(words.hashes())
            ngram_hashes = span_hashes.of(
                np.arange(len(words.starts) - ngram_size + 1), ngram_size
            )
            starts, lengths, anchors = split_into_blocks(
                ngram_hashes, ngram_size, positions, window
            )
            doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": (starts - words.bounds[doc_indices]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": anchors,
                    "digest": span_hashes.of(starts, lengths).view(np.int64),
                }
            )

    schema = "doc_id long, start int, length int, anchor long, digest long"
    return prepare_for_python_tasks(docs, "doc_id").mapInArrow(index_batches, schema)


def classify_blocks(index: DataFrame) -> DataFrame:
    """Return the blocks that may contain a factor or be the source of one, labeled by `kind`.

    A `copy` duplicates a block from an earlier document. Any other block is `crowded` if its anchor has
    too many blocks for one reference, or `contested` if its anchor has differing blocks in multiple documents.
    """
    over_anchor = "OVER (PARTITION BY anchor, piece)"
    kind_expr = f"""CASE
        WHEN doc_id > min(doc_id) OVER (PARTITION BY anchor, piece, digest) THEN 'copy'
        WHEN piece IS NOT NULL OR count(*) {over_anchor} > {REFERENCE_BLOCKS} THEN 'crowded'
        WHEN min(digest) {over_anchor} < max(digest) {over_anchor}
            AND min(doc_id) {over_anchor} < max(doc_id) {over_anchor} THEN 'contested'
    END AS kind"""
    by_anchor = repartition_salted(index, "anchor", "doc_id")
    return by_anchor.selectExpr("* EXCEPT (piece, digest)", kind_expr).filter(
        "kind IS NOT NULL"
    )


def blocks_to_factors(blocks: DataFrame) -> DataFrame:
    """Convert rows with `start` and `length` to factors (`doc_id`, `start`, `end`)."""
    return blocks.selectExpr("doc_id", "bigint(start)", "bigint(start + length) AS end")


def with_block_texts(blocks: DataFrame, block_count: int, docs: DataFrame) -> DataFrame:
    """Fetch the text of the `block_count` blocks from `docs`, returning `anchor`, `doc_id`, `start` and `text`."""

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            flat_blocks = pa.RecordBatch.from_struct_array(chunk["blocks"].flatten())
            doc_indices = np.repeat(
                np.arange(len(chunk)), chunk["blocks"].value_lengths()
            )
            texts = extract_span_texts(
                words,
                words.bounds[doc_indices] + flat_blocks["start"].to_numpy(),
                flat_blocks["length"].to_numpy(),
            )
            columns = [
                flat_blocks["anchor"],
                chunk["doc_id"].take(doc_indices),
                flat_blocks["start"],
                texts,
            ]
            yield pa.record_batch(columns, ["anchor", "doc_id", "start", "text"])

    blocks_by_doc = blocks.groupBy("doc_id").agg(
        expr("collect_list(struct(start, length, anchor)) AS blocks")
    )
    docs_with_blocks = docs.join(
        broadcast_if_small(blocks_by_doc, block_count), "doc_id"
    )
    return docs_with_blocks.mapInArrow(
        extract_texts, "anchor long, doc_id long, start int, text binary"
    )


def _factorize_anchor_blocks(
    blocks: Iterable[tuple], window: int
) -> Iterator[tuple[int, int, int]]:
    """Factorize one anchor's blocks against those of earlier documents. `blocks` must be sorted by `doc_id`."""
    reference = ReferenceIndex(window)
    pending_blocks = []
    for doc_id, rows in groupby(blocks, itemgetter(1)):
        for _, block in pending_blocks:
            reference.add(block)
        pending_blocks = [(start, tuple(text.split())) for _, _, start, text in rows]
        for start, block in pending_blocks:
            yield from (
                (doc_id, start + factor_start, start + factor_end)
                for factor_start, factor_end in reference.factors(block)
            )


def factorize_contested_blocks(blocks: DataFrame, window: int) -> DataFrame:
    """Return the long factors of `contested` blocks, which must include a `text` column."""

    def factorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        factors = (
            factor
            for _, anchor_blocks in groupby(rows, itemgetter(0))
            for factor in _factorize_anchor_blocks(anchor_blocks, window)
        )
        for factor_batch in batched(factors, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(factor_batch, np.int64).T), ["doc_id", "start", "end"]
            )

    by_anchor = repartition_across_tasks(
        blocks.select("anchor", "doc_id", "start", "text"), "anchor"
    )
    return by_anchor.sortWithinPartitions("anchor", "doc_id").mapInArrow(
        factorize_batches, "doc_id long, start long, end long"
    )

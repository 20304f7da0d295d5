"""Substring deduplication: remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

A document's reference is all documents with smaller ids. This is far too large for one task, so it is
indexed in blocks, and each block is factorized against the earlier blocks that may share a window with it.
A document's long factors are its duplicate spans, and match a parse against the full reference exactly.

If few blocks need their text, they are broadcast-joined to the texts. Otherwise, parsing and rewriting
reuse a single shuffle of the texts, and only texts with a skewed anchor are shuffled a second time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, expr, lit

from kindred.llm.arrays import lengths_to_offsets, concat_ranges
from kindred.llm.block_index import (
    blocks_to_factors,
    block_index,
    factorize_contested_blocks,
    classify_blocks,
    with_block_texts,
)
from kindred.llm.crowded_anchors import factorize_skewed_blocks
from kindred.llm.documents import (
    prepare_for_python_tasks,
    select_id_and_text,
    deduplicate_by_id,
)
from kindred.llm.words import TokenizedTexts, map_chunks
from kindred.plans.joins import broadcast_if_small, fits_broadcast, prefilter_by_keys
from kindred.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_count,
)

WINDOW_WORDS = 50


def _merge_overlapping_factors(factors: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent factors into spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = factors.withColumn(
        "opens", col("start") > coalesce(prev_max_end, lit(-1))
    )
    numbered = flagged.withColumn("span", count_if("opens").over(doc_window))
    return (
        numbered.groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _build_classified_blocks(
    docs: DataFrame, window: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialized output of `classify_blocks` and, per kind, the count of blocks that need their text."""
    if window < 1:
        raise ValueError("window must be positive")
    blocks = materialize_with_cleanup(
        docs.sparkSession,
        lambda: classify_blocks(materialize(block_index(docs, window))),
    )
    return blocks, dict(
        blocks.filter("kind != 'copy'").groupBy("kind").count().collect()
    )


def _compute_spans(
    docs: DataFrame, blocks: DataFrame, block_counts: dict[str, int], window: int
) -> DataFrame:
    factors = blocks_to_factors(blocks.filter("kind = 'copy'"))
    if count := block_counts.get("contested"):
        contested_blocks = with_block_texts(
            blocks.filter("kind = 'contested'"), count, docs
        )
        factors = factors.union(factorize_contested_blocks(contested_blocks, window))
    if count := block_counts.get("crowded"):
        skewed_blocks = blocks.filter("kind = 'crowded'")
        candidate_docs = (
            docs
            if fits_broadcast(count)
            else prefilter_by_keys(docs, skewed_blocks.select("doc_id"), count)
        )
        factors = factors.union(
            factorize_skewed_blocks(
                with_block_texts(skewed_blocks, count, candidate_docs), window
            )
        )
    return _merge_overlapping_factors(factors)


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the maximal word spans (`doc_id`, `start`, `end`) that duplicate text in earlier documents.

    Positions are zero-based and `end` is exclusive. A word belongs to a span if it is part of `window`
    consecutive words that also occur in a document with a smaller id. Words are compared without
    normalization, and repeats within one document are ignored. Null, empty and short texts have no spans.

    Rows with a null id are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    Empty input returns no rows.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _compute_spans(texts, *_build_classified_blocks(texts, window), window),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text without its sorted spans and their trailing whitespace, along with its original word count."""
    words = TokenizedTexts(texts)
    flat_spans = spans.flatten()
    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    word_starts = np.append(words.starts, len(words.data))
    start_bytes, end_bytes = (
        word_starts[words.bounds[text_indices] + flat_spans.field(field).to_numpy()]
        for field in ("start", "end")
    )
    span_sizes = (
        np.minimum(end_bytes, words.byte_bounds[text_indices + 1]) - start_bytes
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.byte_bounds[:-1]] = keep_mask[
        concat_ranges(start_bytes, span_sizes)
    ] = False
    offsets = lengths_to_offsets(
        np.diff(words.byte_bounds)
        - 1
        - np.bincount(text_indices, span_sizes, len(texts))
    ).astype(np.int32)
    cleaned_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])
    )
    return pa.StructArray.from_arrays(
        [pc.if_else(texts.is_valid(), cleaned_texts, None), words.counts],
        ["text", "n_words"],
    )


def _listed(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(start, end))) AS spans"),
        expr("sum(end - start) AS n_removed"),
    )


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    """Add each document's sorted `spans` and their word count `n_removed`. Both are null if it has no spans."""
    texts = select_id_and_text(docs)
    blocks, block_counts = _build_classified_blocks(texts, window)
    spans = _compute_spans(texts, blocks, block_counts, window)
    if all(map(fits_broadcast, block_counts.values())):
        spans, span_count = materialize_with_count(spans)
        return prepare_for_python_tasks(docs, "doc_id").join(
            broadcast_if_small(_listed(spans), span_count), "doc_id", "left"
        )
    # Spark reuses a shuffle only within one plan and for the same columns, so join the other columns separately.
    return texts.join(
        docs.drop("text").join(_listed(spans), "doc_id", "left"), "doc_id", "left"
    )


def _rewrite_documents(docs: DataFrame, window: int) -> DataFrame:
    """Remove duplicate spans and return `doc_id`, `text`, `n_words`, `n_removed` and a `rest` struct of the other columns."""
    joined = _with_spans(
        deduplicate_by_id(docs).selectExpr(
            "doc_id", "text", "struct(* EXCEPT (text)) AS rest"
        ),
        window,
    )
    remove_spans_udf = arrow_udf(
        lambda texts, span_lists: map_chunks(_remove_spans, texts, span_lists),
        "text string, n_words long",
    )
    # Mark the UDF as nondeterministic so that a downstream filter does not evaluate it a second time.
    rewritten = joined.withColumn(
        "cut", remove_spans_udf.asNondeterministic()("text", "spans")
    )
    return rewritten.selectExpr(
        "doc_id", "cut.*", "coalesce(n_removed, 0) AS n_removed", "rest"
    )


def deduplicate_texts(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each document.

    Returns `doc_id`, the deduplicated `text`, the original word count `n_words`, and `n_removed`.
    Whitespace outside the spans is preserved, so a text without spans is unchanged, even if it is null.
    """
    return _rewrite_documents(select_id_and_text(docs), window).drop("rest")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate like `deduplicate_texts`, but keep the input columns and drop documents that lose all their words."""
    retained_docs = _rewrite_documents(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return retained_docs.select(
        *(
            name if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )

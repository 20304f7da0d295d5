"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each element and text block contains main content. Independent
predictions can be inconsistent: a long comment may look like an article even though its enclosing list
does not. Each page is therefore decoded jointly, finding the most likely labelling in which an element
is kept if and only if at least one of its children is.

The model is trained on a bounded sample and is a few hundred kilobytes in size. Inference is a single
pass over the pages and needs no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from kindred.llm.boosted_trees import BoostingConfig, Tree, fit_trees, predict_log_odds
from kindred.llm.documents import prepare_for_python_tasks
from kindred.llm.dom import parse_pages
from kindred.llm.dom_features import DomForest, compute_node_features
from kindred.llm.page_layouts import generate_labelled_page
from kindred.llm.words import CHUNK_BYTES, iter_text_chunks
from kindred.plans.partitioning import repartition_across_tasks
from kindred.plans.scratch import materialize, materialize_with_count

# Minimum page frequency for an attribute token to get a polarity, and the number of most frequent tokens to keep.
_MIN_PAGES_PER_TOKEN = 5
_MAX_TOKENS = 5_000

# Maximum number of distinct words taken from a source page to generate synthetic pages.
_SYNTHETIC_SOURCE_WORDS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Training configuration. The sample is capped at `sample_pages` labelled pages and `sample_nodes` nodes."""

    sample_pages: int = 2_500
    sample_nodes: int = 150_000
    boosting: BoostingConfig = BoostingConfig()


@dataclass(frozen=True)
class Extractor:
    """A trained extraction model: attribute token polarities (`leanings`) and boosted trees."""

    leanings: dict[str, float]
    trees: list[Tree]


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct rows by row hash (`draw`). Only sampled rows are shuffled in full."""
    hashed_pages = pages.withColumn("draw", xxhash64(*pages.columns))
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(sample_size)
    )
    return hashed_pages.join(
        broadcast(sampled_hashes), "draw", "left_semi"
    ).dropDuplicates(["draw"])


def generate_synthetic_pages(
    pages: DataFrame, num_pages: int = TrainingConfig.sample_pages
) -> DataFrame:
    """Generate about `num_pages` labelled pages (`html`, `main_text`) with random layouts.

    The words come from a sample of up to `num_pages` rows of `pages`.
    """

    def extract_vocabularies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                " ".join(node.text for node in parse_pages([html.as_py()]))
                for html in batch["html"]
            )
            vocabularies = [
                list(dict.fromkeys(filter(str.isalpha, text.split())))[
                    :_SYNTHETIC_SOURCE_WORDS
                ]
                for text in texts
            ]
            word_lists = pa.array(
                [[word[:30] for word in words] for words in vocabularies],
                pa.list_(pa.string()),
            )
            yield pa.record_batch({"draw": batch["draw"], "words": word_lists})

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generated_pages = [
                generate_labelled_page(**row) for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                list(map(pa.array, zip(*generated_pages))), ["html", "main_text"]
            )

    sample = repartition_across_tasks(
        _sample_pages(pages.select("html"), num_pages), "draw"
    )
    sources, num_sources = materialize_with_count(
        sample.mapInArrow(extract_vocabularies, "draw long, words array<string>")
    )
    copies = sources.selectExpr(
        "*",
        f"explode(sequence(1, {math.ceil(num_pages / max(num_sources, 1))})) AS copy",
    )
    seeded = repartition_across_tasks(
        copies.selectExpr("words", "xxhash64(draw, copy) AS seed"), "seed"
    )
    return materialize(
        seeded.mapInArrow(generate_pages, "html string, main_text string")
    )


def _iter_labelled_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[DomForest, np.ndarray, np.ndarray]]:
    """Yield a forest per chunk of labelled pages, with each node's page hash (`draw`) and main-content label."""
    for chunk in iter_text_chunks(batches, CHUNK_BYTES // 4):
        forest = DomForest(parse_pages(chunk["text"].to_pylist()))
        roots = np.flatnonzero(forest.is_root)
        is_main = np.zeros(len(forest.nodes), bool)
        for root, main_text in zip(roots, chunk["main_text"].to_pylist()):
            blocks = root + np.flatnonzero(forest.is_text[root : forest.end[root]])
            lines = [" ".join(line.split()) for line in main_text.split("\n")]
            matcher = SequenceMatcher(
                None, [forest.nodes[block].text for block in blocks], lines
            )
            for start, _, length in matcher.get_matching_blocks():
                is_main[blocks[start : start + length]] = True
        yield forest, np.repeat(
            chunk["draw"].to_numpy(), forest.end[roots] - roots
        ), forest.total(is_main) > 0


def _compute_token_polarities(sample: DataFrame) -> dict[str, float]:
    """Compute each frequent attribute token's smoothed polarity from node counts: (main - other) / (total + 2)."""

    def extract_node_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for forest, page_hashes, is_main in _iter_labelled_forests(batches):
            tokens = pa.array(
                [node.tokens for node in forest.nodes], pa.list_(pa.string())
            )
            yield pa.record_batch(
                {"draw": page_hashes, "tokens": tokens, "is_main": is_main}
            )

    nodes = sample.mapInArrow(
        extract_node_tokens, "draw long, tokens array<string>, is_main boolean"
    )
    token_stats = nodes.selectExpr(
        "draw", "is_main", "explode(tokens) AS token"
    ).groupBy("token")
    token_stats = token_stats.agg(
        expr("count(DISTINCT draw) AS pages"),
        expr("sum(if(is_main, 1, -1)) / (count(*) + 2) AS leaning"),
    )
    frequent_tokens = token_stats.filter(f"pages >= {_MIN_PAGES_PER_TOKEN}").orderBy(
        desc("pages"), "token"
    )
    return dict(frequent_tokens.select("token", "leaning").take(_MAX_TOKENS))


def train_extractor(
    labelled_pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Extractor:
    """Train a model on pages (`html`) labelled with their `main_text`, one block per line.

    Rows with a null in either column are dropped, duplicates are removed, and other columns are ignored.
    The result does not depend on the input partitioning. A model trained on empty input keeps all text.
    """
    sample = _sample_pages(
        labelled_pages.select("html", "main_text").dropna(), config.sample_pages
    )
    sample = materialize(
        repartition_across_tasks(sample.withColumnRenamed("html", "text"), "draw")
    )
    polarities = _compute_token_polarities(sample)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest, page_hashes, is_main in _iter_labelled_forests(batches):
            feature_rows = pa.array(
                [row.tobytes() for row in compute_node_features(forest, polarities)],
                pa.binary(),
            )
            node_indices = forest.places - forest.root
            yield pa.record_batch(
                {
                    "draw": page_hashes,
                    "place": node_indices,
                    "row": feature_rows,
                    "is_main": is_main,
                }
            )

    node_features = sample.mapInArrow(
        extract_features, "draw long, place long, row binary, is_main boolean"
    )
    nodes, num_nodes = materialize_with_count(node_features)
    if not num_nodes:
        return Extractor(polarities, [])
    sampled_nodes = nodes.filter(
        f"pmod(xxhash64(draw, place), {num_nodes}) < {config.sample_nodes}"
    ).toArrow()
    sampled_nodes = sampled_nodes.sort_by(
        [("draw", "ascending"), ("place", "ascending")]
    )[: config.sample_nodes]
    features = np.frombuffer(
        b"".join(sampled_nodes["row"].to_pylist()), np.float16
    ).reshape(len(sampled_nodes), -1)
    return Extractor(
        polarities,
        fit_trees(features, sampled_nodes["is_main"].to_numpy(), config.boosting),
    )


def select_content_nodes(
    parents: Sequence[int], log_odds: Sequence[float]
) -> list[bool]:
    """Return the most likely keep mask in which an element is kept if and only if at least one child is.

    Nodes must follow their parents, and a root is its own parent. A bottom-up pass computes each node's gain,
    the maximum log-odds that keeping it can add. A top-down pass then selects nodes by their gain.
    """
    gains, best_child = list(log_odds), {}
    for node in reversed(range(len(parents))):
        if node in best_child:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if gains[node] >= gains[best_child.setdefault(parent, node)]:
                best_child[parent] = node
    keep_mask: list[bool] = []
    for node, parent in enumerate(parents):
        has_gain = gains[node] >= 0
        keep_mask.append(
            has_gain
            if parent == node
            else keep_mask[parent] and (has_gain or best_child[parent] == node)
        )
    return keep_mask


def _predict_main_texts(pages: list[str | None], model: Extractor) -> list[str]:
    forest = DomForest(parse_pages(pages))
    log_odds = predict_log_odds(
        model.trees, compute_node_features(forest, model.leanings)
    )
    page_blocks: list[list[str]] = []
    for node, is_main in zip(
        forest.nodes, select_content_nodes(forest.parent.tolist(), log_odds.tolist())
    ):
        if not node.depth:
            page_blocks.append([])
        elif is_main and node.text:
            page_blocks[-1].append(node.text)
    return ["\n".join(lines) for lines in page_blocks]


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Replace the `html` column with `text`, holding the main content blocks in document order, one per line.

    Line break tags also end a block. Null pages and pages without main content give an empty string. All
    rows, including duplicates, are preserved with their other columns, but an existing `text` column is
    overwritten. Empty input returns no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = pa.array(
                _predict_main_texts(chunk["text"].to_pylist(), model), pa.string()
            )
            yield chunk.set_column(chunk.schema.get_field_index("text"), "text", texts)

    renamed = pages.drop("text").withColumnRenamed("html", "text")
    return prepare_for_python_tasks(renamed).mapInArrow(extract, renamed.schema)

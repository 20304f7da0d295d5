import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import spark_partition_id

from kindred.llm.masked_lm import (
    _hash_words,
    count_words,
    compute_pseudo_likelihood,
    train_masked_model,
)
from kindred.llm.window_network import NetworkConfig, WindowNetwork
from kindred.llm.words import TokenizedTexts
from kindred.plans.scratch import materialize
from tests.llm.texts import documents, make_edge_case_rows, generate_text, split_words

TINY_ARCHITECTURE = NetworkConfig(
    reach=1, inputs=5, embedding=2, hidden=3, groups=2, group_size=3
)


def generate_word_pairs(seed: int, n_pairs: int = 200) -> str:
    """Generate independent word pairs in which each word is predictable only from its partner."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(12), k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark, [(seed, generate_word_pairs(seed)) for seed in range(400)]
    )
    return train_masked_model(corpus_df)


def score_texts(spark, model, texts):
    rows = sorted(
        compute_pseudo_likelihood(
            documents(spark, list(enumerate(texts))), model
        ).collect()
    )
    return [row.log_likelihood for row in rows]


def make_random_network() -> WindowNetwork:
    n_weights = len(
        WindowNetwork.untrained(
            TINY_ARCHITECTURE, np.ones(TINY_ARCHITECTURE.outputs)
        ).weights
    )
    return WindowNetwork(
        TINY_ARCHITECTURE, np.random.default_rng(1).normal(size=n_weights)
    )


def test_window_probabilities_sum_to_one():
    log_probs = make_random_network().log_probabilities(
        np.tile([1, 4], (TINY_ARCHITECTURE.outputs, 1)),
        np.arange(TINY_ARCHITECTURE.outputs),
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = make_random_network()
    batch = (np.array([[0, 1], [1, 1], [4, 2], [3, 0]]), np.array([0, 2, 3, 5]))

    def compute_loss(weights):
        return (
            -WindowNetwork(TINY_ARCHITECTURE, weights).log_probabilities(*batch).mean()
        )

    deltas = 1e-6 * np.eye(len(network.weights))
    expected = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in deltas
    ]
    assert network.gradient(*batch) == pytest.approx(expected, abs=1e-6)


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    text = generate_word_pairs(1000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 400))
    perplexity, shuffled_perplexity = (
        math.exp(-log_likelihood / 400)
        for log_likelihood in score_texts(spark, model, [text, shuffled])
    )
    # With unidirectional context, every other word has 12 equally likely values, giving a perplexity of sqrt(12).
    assert perplexity < 1.5 < math.sqrt(12) < 24 < shuffled_perplexity


def test_scores_match_masking_one_word_at_a_time(spark, model):
    texts = [generate_word_pairs(seed, seed) for seed in (1, 2, 30)]
    network = WindowNetwork(model.architecture, model.weights)
    expected = []
    for text in texts:
        token_ids = [
            0,
            0,
            *model.lexicon.look_up(_hash_words(TokenizedTexts(pa.array([text]))))[0],
            0,
            0,
        ]
        examples = [
            (token_ids[i - 2 : i] + token_ids[i + 1 : i + 3], token_ids[i])
            for i in range(2, len(token_ids) - 2)
        ]
        expected.append(
            sum(
                network.log_probabilities(np.array([context]), np.array([target]))[0]
                for context, target in examples
            )
        )
    assert score_texts(spark, model, texts) == pytest.approx(
        expected, rel=1e-4, abs=1e-4
    )


def test_model_quality_is_stable_across_partition_counts(spark, model):
    repartitioned_df = materialize(
        documents(
            spark, [(seed, generate_word_pairs(seed)) for seed in range(400)]
        ).repartition(64)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 64)
    corpus_df = session.read.parquet(*repartitioned_df.inputFiles())
    assert corpus_df.select(spark_partition_id()).distinct().count() > 30
    baseline_score, repartitioned_score = (
        score_texts(spark, trained_model, [generate_word_pairs(1000)])[0] / 400
        for trained_model in (model, train_masked_model(corpus_df))
    )
    assert abs(baseline_score - repartitioned_score) < 0.1


@pytest.mark.parametrize("texts", [6, 2100])
def test_epoch_masks_each_word_once_regardless_of_corpus_size(
    spark, monkeypatch, texts
):
    config = NetworkConfig(
        reach=1, inputs=280, embedding=2, hidden=3, groups=10, group_size=28
    )
    masked_counts = spark.sparkContext.accumulator(
        np.zeros(config.outputs), AddingAccumulatorParam(0)
    )

    class CountingNetwork(WindowNetwork):
        def gradient(self, windows, targets):
            masked_counts.add(np.bincount(targets, minlength=config.outputs))
            return super().gradient(windows, targets)

    monkeypatch.setattr("kindred.llm.masked_lm.WindowNetwork", CountingNetwork)
    corpus_df = spark.range(texts).selectExpr(
        f"repeat('{generate_word_pairs(0, 100)} ', 10) || repeat(' ', id % 50) AS text"
    )
    trained_model = train_masked_model(corpus_df, config)
    assert masked_counts.value.sum() == 2000 * texts
    assert (
        masked_counts.value.tolist()
        == trained_model.lexicon.symbol_counts(config.outputs).tolist()
    )


@pytest.mark.parametrize("max_words", [1000, 30])
def test_untrained_network_matches_unigram_model(spark, max_words):
    texts = [generate_text(seed, 3000) + f" rare{seed}" for seed in range(30)]
    config = NetworkConfig(groups=10, group_size=28)
    untrained_model = train_masked_model(
        documents(spark, list(enumerate(texts))), config, max_words, epochs=0
    )
    counts = Counter(word for text in texts for word in text.split())
    expected = [
        sum(math.log(counts[word] / counts.total()) for word in text.split())
        for text in texts
    ]
    assert score_texts(spark, untrained_model, texts) == pytest.approx(
        expected, rel=1e-3
    )


def test_capped_vocabulary_preserves_total_word_count(spark):
    texts = [generate_text(seed, 500) for seed in range(20)]
    lexicon, rare_words_df = count_words(
        documents(spark, list(enumerate(texts))).select("text"), max_words=30
    )
    top_counts = [
        count
        for _, count in Counter(" ".join(texts).split()).most_common(len(lexicon.keys))
    ]
    assert 20 <= len(lexicon.keys) <= 30
    assert sorted(lexicon.counts, reverse=True) == top_counts
    assert (
        lexicon.shape_counts.sum()
        == lexicon.counts.sum() + rare_words_df.toPandas()["count"].sum()
        == 10_000
    )


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = make_edge_case_rows(0)
    scored = compute_pseudo_likelihood(documents(spark, rows), model).collect()
    assert Counter((row.doc_id, row.n_words) for row in scored) == Counter(
        (i, len(split_words(t))) for i, t in rows
    )
    assert all(
        (row.log_likelihood, row.pseudo_perplexity) == (0, None)
        for row in scored
        if not row.n_words
    )
    assert all(1 < row.pseudo_perplexity < math.inf for row in scored if row.n_words)
    standalone_scores = score_texts(spark, model, [dict(rows)[20]])
    assert [row.log_likelihood for row in scored if row.doc_id == 20] == pytest.approx(
        standalone_scores * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_yields_usable_model(spark, rows):
    docs_df = documents(spark, rows)
    empty_model = train_masked_model(docs_df, stretches=1)
    assert compute_pseudo_likelihood(docs_df, empty_model).count() == len(rows)
    assert score_texts(spark, empty_model, ["word"]) == pytest.approx(
        [-math.log(empty_model.architecture.outputs)]
    )

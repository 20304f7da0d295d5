from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kindred.llm.quality import (
    calibrate_threshold,
    drop_low_quality,
    fit_ranker,
    score_quality,
    train_on_labels,
)
from kindred.llm.quality_features import features, measures
from tests.llm.texts import documents, make_edge_case_rows, generate_text

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(word + "$$$" for word in words),
    lambda words: " ".join(word.upper() + "!!" for word in words[:10] * 8),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:4] for _ in range(30)),
]


def is_good(doc_id: int) -> bool:
    return doc_id % 5 != 0


def corpus(doc_ids) -> list[tuple[int, str]]:
    texts = {i: generate_text(i, 30 + i * 7 % 300) for i in doc_ids}
    return [
        (i, text if is_good(i) else TEXT_CORRUPTIONS[i % 4](text.split()))
        for i, text in texts.items()
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def ranker(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
        (10**9, 0),
        (1020, 1),
        (1021, 1),
    ]
    labels_df = labels(
        spark, [(i, int(is_good(i))) for i in range(150)] + edge_case_labels
    )
    return train_on_labels(
        documents(spark, corpus(range(300)) + make_edge_case_rows(1000)), labels_df
    )


def test_held_out_documents_are_classified_correctly(spark, ranker):
    scored = score_quality(documents(spark, corpus(range(150, 450))), ranker).collect()
    assert sum(row.predicted == is_good(row.doc_id) for row in scored) >= 297


def test_weights_minimize_pairwise_loss(spark):
    rows = corpus(range(30))
    pairs = [
        (a, b) for a in range(30) for b in range(30) if is_good(a) > is_good(b)
    ] + [(0, 1), (5, 2)]
    model = fit_ranker(
        documents(spark, rows), spark.createDataFrame(pairs, "winner long, loser long")
    )
    feature_vectors = [
        features(measures(pa.array([text])))[0].astype(float) for _, text in rows
    ]
    feature_diffs = [
        feature_vectors[winner] - feature_vectors[loser] for winner, loser in pairs
    ]
    gradient = model.weights - sum(
        diff / (1 + np.exp(diff @ model.weights)) for diff in feature_diffs
    )
    assert np.abs(gradient).max() < 0.01 < np.abs(model.weights).max()
    scores = [
        row.score
        for row in sorted(score_quality(documents(spark, rows), model).collect())
    ]
    assert scores == pytest.approx(
        [
            1 / (1 + np.exp(model.cut - vector @ model.weights))
            for vector in feature_vectors
        ]
    )


def test_edge_case_row_scores_depend_only_on_text(spark, ranker):
    rows = make_edge_case_rows(0)
    scored = score_quality(documents(spark, rows), ranker).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (0, 1)}) == 1
    assert len({row.score for row in scored if row.doc_id == 20}) == 1


def test_drops_low_quality_rows_and_preserves_columns(spark, ranker):
    docs_df = documents(spark, corpus(range(20)))
    assert sorted(drop_low_quality(docs_df, ranker).collect()) == [
        row for row in docs_df.collect() if is_good(row.doc_id)
    ]


def test_learns_graded_preferences_and_applies_quantile_threshold(spark):
    def generate_noisy_text(doc_id):
        return " ".join(
            word + "#" * (position < doc_id % 100)
            for position, word in enumerate(generate_text(doc_id, 100).split())
        )

    docs_df = documents(spark, [(i, generate_noisy_text(i)) for i in range(200)])
    pairs = [(i, i + gap) for gap in (5, 10, 30) for i in range(100 - gap)] + [
        (None, 1),
        (1, 10**9),
        (7, 7),
    ]
    ranker = fit_ranker(
        docs_df, spark.createDataFrame(pairs, "winner long, loser long")
    )
    scored = score_quality(
        docs_df, calibrate_threshold(ranker, docs_df, 0.25)
    ).collect()
    rejected_ids = [row.doc_id for row in scored if not row.predicted]
    assert len(rejected_ids) == pytest.approx(50, abs=1)
    assert min(doc_id % 100 for doc_id in rejected_ids) >= 65


@pytest.mark.parametrize(
    ("ids", "known"),
    [([], [(1, 1), (2, 0)]), (range(9), []), (range(9), [(1, 0), (2, 0)])],
)
def test_accepts_all_documents_without_preference_pairs(spark, ids, known):
    docs_df = documents(spark, corpus(ids))
    ranker = train_on_labels(docs_df, labels(spark, known))
    assert sorted(score_quality(docs_df, ranker).collect()) == [
        (i, 0.5, 1) for i in ids
    ]

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kindred.llm import jaccard_join
from kindred.llm.jaccard_join import drop_near_duplicates, compute_similarity_classes
from kindred.llm.lsh_forest import LABEL_DIGITS, LshForestConfig, ForestShard
from tests.llm.texts import (
    get_texts_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def corpus() -> list[tuple]:
    texts = [generate_text(seed, 80) for seed in range(10)]
    texts += [
        replace_random_words(generate_text(20, 150), seed, 1 + seed % 3)
        for seed in range(40)
    ]
    texts += [texts[12]] * 25 + [
        texts[0].replace(" ", "\n  "),
        "one",
        "one two",
        "la " * 9,
        "la " * 90,
    ]
    chain = [generate_text(21, 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    unique_words = [f"w{i}" for i in range(104)]
    # The longest text has 100 shingles; the second shares exactly 80 of them and the third 79.
    texts += [
        *chain[::2],
        *chain[1::2],
        *(" ".join(unique_words[:length]) for length in (104, 84, 83)),
    ]
    return [
        ((i * 37) % 101 - 50, text) for i, text in enumerate(texts)
    ] + make_edge_case_rows(2**40)


def brute_force(rows) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in get_texts_by_id(rows).items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    classes = {doc_id: doc_id for doc_id in shingles}
    for a, b in links:
        min_id, max_id = sorted((classes[a], classes[b]))
        classes = {
            doc_id: min_id if class_id == max_id else class_id
            for doc_id, class_id in classes.items()
        }
    return {
        doc_id: (classes[doc_id], sum(doc_id in link for link in links))
        for doc_id in shingles
    }


def test_classes_and_link_counts_match_brute_force(spark, any_limits):
    actual_df = compute_similarity_classes(documents(spark, corpus()))
    assert actual_df.dtypes == [
        ("doc_id", "bigint"),
        ("class_id", "bigint"),
        ("n_links", "bigint"),
    ]
    assert sorted(actual_df.collect()) == [
        (doc_id, *rest) for doc_id, rest in brute_force(corpus()).items()
    ]


def test_deduplication_keeps_one_document_per_class_and_preserves_columns(
    spark, any_limits
):
    docs_df = documents(spark, corpus())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    class_ids = {class_id for class_id, _ in brute_force(corpus()).values()}
    assert sorted(deduplicated_df["doc_id", "class_id"].collect()) == [
        (class_id, "own class_id") for class_id in sorted(class_ids)
    ]


@pytest.fixture
def routed_sets(monkeypatch) -> list[int]:
    """Set the shard size to eight sets and record how many sets each join routes to shards."""
    counts = []
    original_by_lanes = jaccard_join._by_lanes

    def record_route_count(docs_df, routes_df, *args):
        counts.append(routes_df.count())
        return original_by_lanes(docs_df, routes_df, *args)

    monkeypatch.setattr(jaccard_join, "SHARD_SETS", 8)
    monkeypatch.setattr(jaccard_join, "_by_lanes", record_route_count)
    return counts


def test_counts_links_in_dense_cluster_without_all_pairs_join(spark, routed_sets):
    base_text = generate_text(30, 400)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, 1)) for doc_id in range(200)
    ]
    # Add exact duplicates, plus increasingly dissimilar documents with the smallest IDs.
    rows += [
        (500, rows[7][1]),
        (501, rows[7][1]),
        *(
            (-n_edits, replace_random_words(base_text, n_edits, n_edits))
            for n_edits in (6, 8, 25)
        ),
    ]
    actual = compute_similarity_classes(documents(spark, rows)).collect()
    assert sorted(actual) == [
        (doc_id, *rest) for doc_id, rest in brute_force(rows).items()
    ]
    assert sum(routed_sets) < 3 * len(rows)


def test_deduplicates_sparse_cluster_without_all_pairs_join(spark, routed_sets):
    base_text = generate_text(31, 400)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, 0 if doc_id == 100 else 7))
        for doc_id in range(200)
    ]
    assert drop_near_duplicates(documents(spark, rows)).select("doc_id").collect() == [
        (0,)
    ]
    assert sum(routed_sets) < 2 * len(rows)


@given(
    st.lists(st.sets(st.integers(0, 60), max_size=12), min_size=2, max_size=6),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_all_pairs_in_clique_meet_jaccard_threshold(edits, threshold):
    config = LshForestConfig(threshold)
    hub = set(range(40))
    clique = [
        candidate
        for candidate in (hub ^ edit for edit in edits)
        if config.in_clique(len(hub), len(candidate), len(hub & candidate))
    ]
    assert all(
        len(a & b) / len(a | b) >= threshold for a, b in combinations([hub, *clique], 2)
    )


def test_empty_input_returns_no_classes(spark):
    assert compute_similarity_classes(documents(spark, [])).collect() == []


def test_prefix_collision_rate_matches_recall_estimate_assumption():
    config = LshForestConfig()
    word_lists = [[f"{pair_id}-{i}" for i in range(54)] for pair_id in range(400)]
    full_texts, truncated_texts = (
        pa.array(" ".join(words[:length]) for words in word_lists)
        for length in (54, 44)
    )
    differences = config.labels(*config.shingle_sets(full_texts)) ^ config.labels(
        *config.shingle_sets(truncated_texts)
    )
    for prefix_length in range(1, LABEL_DIGITS + 1):
        assert np.mean(
            differences >> 8 * (LABEL_DIGITS - prefix_length) == 0
        ) == pytest.approx(0.8**prefix_length, abs=0.02)


def test_search_stops_shortening_prefixes_at_target_recall(monkeypatch):
    config = LshForestConfig()
    base_text = generate_text(1, 1000)
    shingles, offsets = config.shingle_sets(
        pa.array(
            [
                *(replace_random_words(base_text, seed, 1) for seed in range(80)),
                generate_text(2, 1000),
            ]
        )
    )
    shingle_sets = np.split(shingles, offsets[1:-1])
    labels = list(config.labels(shingles, offsets))
    shard = ForestShard(config, shingle_sets, labels)
    prefix_lengths = []
    original_below_prefixes = ForestShard._below_prefixes
    monkeypatch.setattr(
        ForestShard,
        "_below_prefixes",
        lambda *args: prefix_lengths.append(args[-1]) or original_below_prefixes(*args),
    )

    assert len(shard.search(shingle_sets[79], labels[79], among=79)) == 79
    assert prefix_lengths == [7]
    assert len(shard.search(shingle_sets[80], labels[80], among=80)) == 0
    assert prefix_lengths[1:] == [7, 6, 5]


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="within reach"):
        LshForestConfig(threshold=0.1, trees=4)

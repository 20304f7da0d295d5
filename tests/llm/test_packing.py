import random
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kindred.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack,
    training_costs,
)

COSTS = training_costs([32, 64, 128, 256], overhead=4, attention_span=1024)


def make_token_counts_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens long").selectExpr(
        "*", "1 AS shard", "2 AS capacity"
    )


def lengths(count: int) -> list[int]:
    rng = random.Random(0)
    return [1 + int(rng.lognormvariate(3, 1.2)) for _ in range(count)]


def test_assigns_chunk_to_best_fitting_sequence():
    assert best_fit_decreasing([7, 6, 4, 3], {10: 1}) == (
        [0, 1, 1, 0],
        [0, 0, 6, 7],
        [10, 10],
    )
    assert best_fit_decreasing([8, 6, 3, 1], {10: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 6, 9],
        [10, 10],
    )


def test_new_sequence_uses_cheapest_length_and_is_then_downsized():
    assert best_fit_decreasing([5] * 5, {5: 6, 10: 10, 20: 30})[2] == [10, 10, 5]
    assert best_fit_decreasing([5] * 4, {5: 6, 10: 10, 20: 19})[2] == [20]
    # The size-4 chunks count towards the second long sequence's estimated fill, but are packed into the first.
    assert best_fit_decreasing([11, 10, 4, 4], {11: 11, 20: 15}) == (
        [0, 1, 0, 0],
        [0, 0, 11, 15],
        [20, 11],
    )


@given(st.lists(st.integers(1, 256), max_size=40))
def test_best_fit_decreasing_matches_brute_force(sizes):
    sizes, capacities, used_tokens, placements = sorted(sizes, reverse=True), [], [], []
    for next_index, size in enumerate(sizes, 1):
        candidates = [
            (capacity - used, i)
            for i, (capacity, used) in enumerate(zip(capacities, used_tokens))
        ]
        _, sequence_id = min(
            (candidate for candidate in candidates if candidate[0] >= size),
            default=(0, len(used_tokens)),
        )
        if sequence_id == len(used_tokens):
            estimated_fill = {
                n: min(
                    n,
                    size
                    + sum(
                        later_size
                        for later_size in sizes[next_index:]
                        if size + later_size <= n
                    ),
                )
                for n in COSTS
            }
            capacities.append(
                min(
                    (n for n in COSTS if n >= size),
                    key=lambda n: COSTS[n] / estimated_fill[n],
                )
            )
            used_tokens.append(0)
        placements.append((sequence_id, used_tokens[sequence_id]))
        used_tokens[sequence_id] += size
    sequence_ids, offsets, final_capacities = best_fit_decreasing(sizes, COSTS)
    assert list(zip(sequence_ids, offsets)) == placements
    assert final_capacities == [
        min(n for n in COSTS if n >= used) for used in used_tokens
    ]


def test_mixed_lengths_cost_less_than_fixed_max_length():
    sizes = sorted((min(size, 256) for size in lengths(2000)), reverse=True)
    mixed_cost, fixed_cost = (
        sum(map(COSTS.get, best_fit_decreasing(sizes, costs)[2]))
        for costs in (COSTS, {256: COSTS[256]})
    )
    assert mixed_cost < 0.95 * fixed_cost


def test_packs_each_token_once_with_little_padding(spark, any_limits):
    token_counts = dict(enumerate([*lengths(1500), 256, 257, 512, 100_000]))
    edge_case_rows = [
        (None, 5),
        (-1, None),
        (-2, 0),
        (-3, -4),
        (0, token_counts[0]),
        (1, 0),
    ]
    chunks = pack(
        make_token_counts_df(spark, [*token_counts.items(), *edge_case_rows]), COSTS
    ).collect()

    assert sorted(chunk[:3] for chunk in chunks) == [
        (doc_id, start, min(count - start, 256))
        for doc_id, count in token_counts.items()
        for start in range(0, count, 256)
    ]
    total_capacity = 0
    for _, sequence_chunks in groupby(
        sorted(chunks, key=lambda chunk: chunk[3:]), lambda chunk: chunk.sequence_id
    ):
        sequence_chunks = list(sequence_chunks)
        *offsets, used_tokens = accumulate(
            (chunk.n_tokens for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == offsets
        assert {chunk.capacity for chunk in sequence_chunks} == {
            min(length for length in COSTS if length >= used_tokens)
        }
        total_capacity += sequence_chunks[0].capacity
    assert sum(token_counts.values()) / total_capacity > 0.98


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(doc_id, 20) for doc_id in range(50)]
    assert sorted(pack(make_token_counts_df(spark, rows), COSTS).collect()) == sorted(
        pack(make_token_counts_df(spark, rows[::-1]), COSTS).collect()
    )


def test_sequences_are_assembled_from_chunks_and_padded(spark):
    tokenized_df = spark.createDataFrame(
        [(1, list(range(10, 20))), (2, [7] * 5)], "doc_id long, ids array<int>"
    )
    chunks_df = pack(
        tokenized_df.selectExpr("doc_id", "size(ids) AS n_tokens"), {4: 5, 8: 8}
    )
    assert sorted(assemble_sequences(chunks_df, tokenized_df, pad_id=0).collect()) == [
        (0, list(range(10, 18)), [1], [0]),
        (1, [7, 7, 7, 7, 7, 18, 19, 0], [2, 1], [0, 5]),
    ]


def test_accepts_empty_input_and_rejects_empty_costs(spark):
    assert pack(make_token_counts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        pack(make_token_counts_df(spark, []), {})


def test_assembly_matches_packing_for_duplicate_and_null_rows(spark):
    rows = [
        (1, [5, 6, 7]),
        (1, [5, 6, 7]),
        (2, [9]),
        (2, [3, 4]),
        (3, None),
        (4, []),
        (None, [8]),
    ]
    tokenized_df = spark.createDataFrame(
        rows, "doc_id long, ids array<int>"
    ).selectExpr("*", "size(ids) AS n_tokens")
    sequences_df = assemble_sequences(
        pack(tokenized_df, {8: 1.0}), tokenized_df, pad_id=0
    )
    assert sequences_df.drop("sequence_id").collect() == [
        ([5, 6, 7, 3, 4, 0, 0, 0], [1, 2], [0, 3])
    ]

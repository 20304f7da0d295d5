"""Best-fit bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., ICML 2024). The pieces
are hash-partitioned into shards, and each shard is packed by one task, longest piece first. A piece goes
to the open sequence with the tightest fit. If none has room, a new sequence is opened at the length with
the lowest expected cost per token. Finally, every sequence shrinks to the cheapest length
that fits its contents (Friesen and Langston, SIAM J. Comput. 1986).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, lit, pmod, struct, xxhash64

from kindred.llm.arrays import lengths_to_offsets
from kindred.llm.documents import deduplicate_by_id
from kindred.plans.scratch import materialize, materialize_with_count

# Target number of pieces per shard. Larger shards would barely reduce padding.
SHARD_PIECES = 20_000


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_span: float = 65_536
) -> dict[int, float]:
    """Return the training cost of a sequence of each length, in tokens.

    The cost is the length, plus a fixed `overhead`, plus a quadratic attention term that doubles the token cost at `attention_span`.
    """
    return {
        length: overhead + length + length * length / attention_span
        for length in lengths
    }


DEFAULT_COSTS = training_costs([512, 1024, 2048, 4096, 8192])


def best_fit_decreasing(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces given in descending size order. Return each piece's sequence and offset, and each sequence's length."""
    ascending_sizes = sizes[::-1]
    prefix_sums = lengths_to_offsets(ascending_sizes).tolist()

    def cost_per_token(length: int, size: int, num_remaining: int) -> float:
        candidate_tokens = prefix_sums[
            bisect_left(ascending_sizes, length - size + 1, hi=num_remaining)
        ]
        return costs[length] / min(length, size + candidate_tokens)

    lengths = sorted(costs)
    open_sequences = []
    used_tokens = []
    sequences = []
    offsets = []
    for num_processed, size in enumerate(sizes, 1):
        best_index = bisect_left(open_sequences, (size,))
        if best_index < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_index)
        else:
            candidate_lengths, sequence = lengths[bisect_left(lengths, size) :], len(
                used_tokens
            )
            _, free_space = min(
                (cost_per_token(length, size, len(sizes) - num_processed), length)
                for length in candidate_lengths
            )
            used_tokens.append(0)
        sequences.append(sequence)
        offsets.append(used_tokens[sequence])
        used_tokens[sequence] += size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence))
    return (
        sequences,
        offsets,
        [
            min(lengths[bisect_left(lengths, used) :], key=costs.get)
            for used in used_tokens
        ],
    )


def pack(
    doc_lengths: DataFrame, costs: Mapping[int, float] = DEFAULT_COSTS
) -> DataFrame:
    """Pack every token of the documents (`doc_id`, `n_tokens`) into sequences of the lengths listed in `costs`.

    Returns one row per piece: `doc_id`, the piece's `token_start` and `n_tokens` within the document,
    its `sequence_id`, its `offset` in that sequence, and the sequence's `capacity`. Among pieces of equal
    length, the smaller id is placed first. Documents with a null or non-positive token count produce
    no pieces. Rows with a null id are dropped, duplicate ids keep the greatest token
    count, and other columns are ignored. Empty input returns no rows.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "costs must give a positive cost for at least one positive length"
        )
    max_length, costs = max(costs), dict(costs)
    token_counts = materialize(
        doc_lengths.selectExpr(
            "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS n_tokens"
        )
    )
    pieces, num_pieces = materialize_with_count(
        deduplicate_by_id(token_counts, prefer="n_tokens")
        .filter("n_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0, n_tokens - 1, {max_length})) AS token_start"
        )
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(n_tokens - token_start, {max_length}) AS n_tokens",
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        sequences, offsets, lengths = map(
            np.array, best_fit_decreasing(shard["n_tokens"].to_pylist(), costs)
        )
        assignments = {
            "sequence_id": shard["shard"][0].as_py() << 32 | sequences,
            "offset": offsets,
        }
        return pa.table(
            {name: shard[name] for name in piece_columns}
            | assignments
            | {"capacity": lengths[sequences]}
        )

    piece_columns = pieces.columns
    num_shards = max(1, math.ceil(num_pieces / SHARD_PIECES))
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("doc_id", "token_start"), lit(num_shards))
    )
    schema = "doc_id long, token_start long, n_tokens long, sequence_id long, offset long, capacity long"
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(
    pieces: DataFrame, tokenised: DataFrame, pad_id: int
) -> DataFrame:
    """Fill the sequences planned by `pack` with the documents' token `ids`, as returned by `read_shards`.

    Each row has a `sequence_id`, its `ids` padded to capacity, and the `doc_ids` and `offsets` of its
    pieces, which a trainer can use to mask attention between documents. As in `pack`, rows are
    deduplicated by document id, keeping the longest.
    """
    deduplicated = deduplicate_by_id(
        tokenised.selectExpr("doc_id", "ids", "array_size(ids) AS n_tokens"),
        prefer="n_tokens",
    )
    pieces_by_doc = pieces.groupBy("doc_id").agg(
        collect_list(struct(pieces.columns)).alias("pieces")
    )
    slice_sql = "transform(pieces, piece -> struct(piece, slice(ids, int(piece.token_start) + 1, int(piece.n_tokens))))"
    parts = deduplicated.join(pieces_by_doc, "doc_id").selectExpr(
        f"inline({slice_sql}) AS (piece, ids)"
    )
    sorted_parts = expr(
        "sort_array(collect_list(struct(piece.offset, piece.doc_id, ids))) AS parts"
    )
    sequences = parts.groupBy("piece.sequence_id", "piece.capacity").agg(
        sorted_parts, expr("sum(size(ids)) AS fill")
    )
    padded_ids_sql = f"flatten(parts.ids) || array_repeat({int(pad_id)}, int(capacity - fill)) AS ids"
    return sequences.selectExpr(
        "sequence_id",
        padded_ids_sql,
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )

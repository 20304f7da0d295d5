"""Document scoring by masked pseudo-likelihood (Salazar et al., ACL 2020).

Each word in turn is masked and predicted from its context on both sides, and a document's score
is the sum of these conditional log-probabilities. Text that is unlike the corpus scores low.

The network predicts frequent words directly. For any other word it predicts the word's shape, which
is derived from its capitalisation and suffix, and the corpus counts give the word's probability
within that shape. Counts and training cover every word. Each task trains a replica of the network
on its own partition, and the replicas are averaged after every training round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod

from kindred.llm.arrays import mix, concat_ranges, reduce_segments
from kindred.llm.documents import prepare_for_python_tasks, select_id_and_text
from kindred.llm.window_network import Adam, NetworkConfig, WindowNetwork
from kindred.llm.words import BATCH_BYTES, TokenizedTexts, iter_text_chunks
from kindred.plans.joins import salted_join
from kindred.plans.scratch import materialize

# Symbol 0 marks a document boundary. Next come the word shapes, then the words by descending frequency.
_BOUNDARY_SYMBOL = 0
_NUM_WORD_SHAPES = 256

# Bytes of text per training chunk. Training examples are randomly ordered within each chunk.
_TRAIN_BYTES = 3 << 20

# Approximate minimum words per replica: averaging many briefly trained replicas loses most of what they learn.
WORDS_PER_REPLICA = 750_000

_TRAIN_BATCH_SIZE = 1024
_SCORE_BATCH_SIZE = 4096

# Weights are averaged as fixed-point integers, so the sum does not depend on the order in which tasks finish.
_FIXED_POINT_SCALE = 1 << 16


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word, storing the word's shape in the lowest byte."""
    first, last, second_last = (
        words.data[offsets]
        for offsets in (words.starts, words.ends - 1, words.ends - 2)
    )
    capitalised = (first >= ord("A")) & (first <= ord("Z"))
    shapes = mix(np.arange(1 << 17, dtype=np.uint64)) % (_NUM_WORD_SHAPES - 1) + 1
    shape_features = (
        capitalised.astype(np.int32) << 16 | second_last.astype(np.int32) << 8 | last
    )
    return (words.hashes() << 8 | shapes[shape_features]).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """The sorted `keys` of the frequent words with their `counts` and `symbols`, and the count of every shape."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    shape_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. Out-of-vocabulary words fall back to their shape and a count of 1."""
        encoded = pa.array(keys).dictionary_encode()
        unique_keys = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        indices = np.searchsorted(self.keys, unique_keys)
        in_lexicon = indices < len(self.keys)
        in_lexicon[in_lexicon] = (
            self.keys[indices[in_lexicon]] == unique_keys[in_lexicon]
        )
        symbols = unique_keys % _NUM_WORD_SHAPES
        counts = np.ones(len(unique_keys), np.float32)
        symbols[in_lexicon], counts[in_lexicon] = (
            self.symbols[indices[in_lexicon]],
            self.counts[indices[in_lexicon]],
        )
        return symbols.take(inverse), counts.take(inverse)

    def symbol_counts(self, vocab_size: int) -> np.ndarray:
        """Return each symbol's frequency, counting words with a symbol of `vocab_size` or above under their shapes."""
        in_vocab = self.symbols < vocab_size
        counts = np.zeros(vocab_size)
        counts[self.symbols[in_vocab]] = self.counts[in_vocab]
        counts[:_NUM_WORD_SHAPES] = self.shape_counts - np.bincount(
            self.keys[in_vocab] % _NUM_WORD_SHAPES,
            self.counts[in_vocab],
            _NUM_WORD_SHAPES,
        )
        return counts


def count_words(texts: DataFrame, max_words: int) -> tuple[Lexicon, DataFrame | None]:
    """Count word frequencies across all texts.

    Returns a lexicon of at most `max_words` of the most frequent words, and a table (`key`, `count`)
    of any others that occur more than once.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, BATCH_BYTES):
            keys = np.concatenate(
                [
                    _hash_words(TokenizedTexts(chunk["text"]))
                    for chunk in iter_text_chunks([batch])
                ]
            )
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "count"]
            )

    partial_counts = texts.mapInArrow(count_partition, "key long, count long")
    totals = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    # Find the frequency cutoff from a histogram of at most 512 levels by 256 shapes to avoid a global sort.
    level = expr("int(8 * log2(count))")
    histogram = totals.groupBy(level, pmod("key", lit(_NUM_WORD_SHAPES))).agg(
        expr("count_if(count > 1)"), F.sum("count")
    )
    levels, shapes, num_repeated, occurrences = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    cutoff = int(np.sum(np.cumsum(np.bincount(levels, num_repeated)[::-1]) > max_words))
    repeated = totals.filter("count > 1")
    keys, counts = (
        column.to_numpy()
        for column in repeated.filter(level >= cutoff).toArrow().sort_by("key").columns
    )
    symbols = _NUM_WORD_SHAPES + np.argsort(np.argsort(-counts, kind="stable"))
    lexicon = Lexicon(
        keys, counts, symbols, np.bincount(shapes, occurrences, _NUM_WORD_SHAPES)
    )
    return lexicon, repeated.filter(level < cutoff) if cutoff else None


class _Tokens:
    """A batch of texts, encoded as the network's inputs and targets."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon, architecture: NetworkConfig):
        words = TokenizedTexts(texts)
        radius = architecture.reach
        keys = _hash_words(words)
        symbols, self.counts = lexicon.look_up(keys)
        self.keys, self.bounds = keys, words.bounds
        self.targets = np.where(
            symbols < architecture.outputs, symbols, keys & _NUM_WORD_SHAPES - 1
        )
        self._narrow_targets = self.targets.astype(
            np.min_scalar_type(architecture.outputs)
        )
        self._places = concat_ranges(
            words.bounds[:-1] + radius * np.arange(1, len(texts) + 1), words.counts
        )
        self._inputs = np.full(len(keys) + radius * (len(texts) + 1), _BOUNDARY_SYMBOL)
        self._inputs[self._places] = np.where(
            symbols < architecture.inputs, symbols, keys & _NUM_WORD_SHAPES - 1
        )
        self._around = np.delete(np.arange(-radius, radius + 1), radius)

    def unlisted(self) -> pa.Array:
        """Return the keys of each text's out-of-vocabulary words, i.e. those not in the lexicon."""
        indices = np.flatnonzero(self.counts == 1)
        return pa.ListArray.from_arrays(
            np.searchsorted(indices, self.bounds).astype(np.int32), self.keys[indices]
        )

    def batches(
        self, token_indices: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of token indices, each sorted by target, with their context windows."""
        for start in range(0, len(token_indices), batch_size):
            indices = token_indices[start : start + batch_size]
            indices = indices[np.argsort(self._narrow_targets[indices], kind="stable")]
            yield indices, self._inputs[self._places[indices] + self._around[:, None]].T


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. The bounded `lexicon` and `weights` are sent to every task; the unbounded `rare_words` is joined."""

    lexicon: Lexicon
    rare_words: DataFrame | None
    architecture: NetworkConfig
    weights: np.ndarray


def _train_round(
    texts: DataFrame,
    broadcast_lexicon: Broadcast,
    network: WindowNetwork,
    learning_rate: float,
    seed: int,
) -> WindowNetwork:
    """Train a replica of the network in every task, and average the replicas weighted by step count."""
    architecture = network.architecture
    initial_weights = network.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = WindowNetwork(architecture, initial_weights.copy())
        steps = 0
        optimiser = Adam(replica.weights, learning_rate)
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        lexicon = Lexicon(**broadcast_lexicon.value)
        for chunk in iter_text_chunks(batches, _TRAIN_BYTES):
            tokens = _Tokens(chunk["text"], lexicon, architecture)
            for indices, windows in tokens.batches(
                rng.permutation(len(tokens.targets)), _TRAIN_BATCH_SIZE
            ):
                optimiser.step(replica.gradient(windows, tokens.targets[indices]))
                steps += 1
        if steps:
            deltas = np.append(
                np.rint(
                    (replica.weights - initial_weights) * _FIXED_POINT_SCALE
                ).astype(np.int64),
                _FIXED_POINT_SCALE,
            )
            yield pa.record_batch(
                {"slot": np.arange(len(deltas)), "move": steps * deltas}
            )

    sums = (
        texts.mapInArrow(train_partition, "slot long, move long")
        .groupBy("slot")
        .agg(F.sum("move").alias("move"))
    )
    deltas = sums.toArrow().sort_by("slot")["move"].to_numpy()
    return (
        WindowNetwork(
            architecture,
            initial_weights + (deltas[:-1] / deltas[-1]).astype(np.float32),
        )
        if len(deltas)
        else network
    )


def train_masked_model(
    docs: DataFrame,
    architecture: NetworkConfig = NetworkConfig(),
    max_words: int = 1 << 18,
    epochs: int = 1,
    stretches: int = 3,
    learning_rate: float = 0.02,
) -> MaskedModel:
    """Train on every `text` in full, masking each word once per epoch, regardless of corpus size.

    Each epoch is split into `stretches` rounds, and the replicas are averaged after each round. Small
    partitions are coalesced, so the weights depend on the partitioning but model quality barely does. A
    corpus without words produces a uniform model.
    """
    if min(architecture.inputs, architecture.outputs) < _NUM_WORD_SHAPES:
        raise ValueError(
            f"the network needs at least {_NUM_WORD_SHAPES} input and output symbols"
        )
    texts = prepare_for_python_tasks(docs.selectExpr("string(text) AS text"))
    lexicon, rare_words = count_words(texts, max_words)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(vars(lexicon))
    network = WindowNetwork.untrained(
        architecture, lexicon.symbol_counts(architecture.outputs)
    )
    max_replicas = max(
        1, math.ceil(lexicon.shape_counts.sum() / (stretches * WORDS_PER_REPLICA))
    )
    for step in range(epochs * stretches):
        round_texts = texts.filter(
            f"pmod(xxhash64(text), {stretches}) = {step % stretches}"
        ).coalesce(max_replicas)
        decayed_rate = learning_rate * (1 - step / (epochs * stretches))
        network = _train_round(
            round_texts, broadcast_lexicon, network, decayed_rate, step
        )
    return MaskedModel(lexicon, rare_words, architecture, network.weights)


def _adjust_for_rare_words(scored: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Correct each `log_likelihood` for its out-of-vocabulary (`unlisted`) words, which were scored with a count of 1."""
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    oov_words = scored.selectExpr("row", "explode(unlisted) AS key")
    with_counts = salted_join(oov_words, rare_words, "key", "row", counts=rare_words)
    corrections = with_counts.groupBy("row").agg(
        expr("sum(cast(ln(count) AS decimal(8, 6))) AS gain")
    )
    return scored.join(corrections, "row", "left").withColumn(
        "log_likelihood", expr("log_likelihood + coalesce(gain, 0)")
    )


def compute_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score every word and return each row's `doc_id`, `n_words`, `log_likelihood` and `pseudo_perplexity`.

    Words unseen in training are given a count of 1. A null, empty or blank text has a
    log-likelihood of 0 and a null perplexity. Rows with null or duplicate ids are scored like any
    other, and other columns are ignored.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(vars(model.lexicon))
    architecture = model.architecture
    weights = model.weights
    symbol_counts = np.maximum(
        model.lexicon.symbol_counts(architecture.outputs), 1
    ).astype(np.float32)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(architecture, weights)
        for chunk in iter_text_chunks(batches):
            tokens = _Tokens(
                chunk["text"], Lexicon(**broadcast_lexicon.value), architecture
            )
            log_probs = np.log(tokens.counts / symbol_counts[tokens.targets])
            for indices, windows in tokens.batches(
                np.arange(len(log_probs)), _SCORE_BATCH_SIZE
            ):
                log_probs[indices] += network.log_probabilities(
                    windows, tokens.targets[indices]
                )
            columns = [
                chunk["doc_id"],
                np.diff(tokens.bounds),
                reduce_segments(np.add, log_probs, tokens.bounds),
            ]
            yield pa.record_batch(
                [*columns, tokens.unlisted()],
                ["doc_id", "n_words", "log_likelihood", "unlisted"],
            )

    schema = "doc_id long, n_words long, log_likelihood double, unlisted array<long>"
    scored = prepare_for_python_tasks(select_id_and_text(docs)).mapInArrow(
        score_partition, schema
    )
    if model.rare_words is not None:
        scored = _adjust_for_rare_words(scored, model.rare_words)
    perplexity = "exp(-try_divide(log_likelihood, n_words)) AS pseudo_perplexity"
    return scored.selectExpr("doc_id", "n_words", "log_likelihood", perplexity)

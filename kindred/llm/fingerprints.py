"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

A document is a bag of terms, each weighted by 1 + ln(term frequency). Each sample selects one term and
its quantised weight, using gamma variates that depend only on the term. The probability that two
documents produce the same sample equals their generalised Jaccard similarity: the sum of the per-term
minimum weights divided by the sum of the maximums. Fingerprinting is map-only and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    length,
    lit,
    sequence,
    size,
    substring,
)

from kindred.llm.arrays import unique_per_segment, mix, generate_seeds
from kindred.llm.words import TokenizedTexts, map_chunks

NUM_SAMPLES = 64

# Hex digits stored per sample. Distinct samples collide with probability 1/65,536.
SAMPLE_DIGITS = 4

# Variates are computed once per weighted term per chunk, so larger chunks reuse more of them.
_CHUNK_BYTES = 4 << 20


def _hash_to_uniforms(terms: np.ndarray, seed: np.uint64) -> list[np.ndarray]:
    """Hash each term to three independent uniform values in (0, 1)."""
    hashes = mix(terms ^ seed)
    bit_fields = (
        (hashes >> shift).astype(np.int32) & 0x1FFFFF for shift in (0, 21, 42)
    )
    return [(field.astype(np.float32) + 0.5) * 2.0**-21 for field in bit_fields]


def _draw_weighted_sample(
    terms: np.ndarray, log_weights: np.ndarray, seed_pair: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weighted term's arrival time and quantised log weight for one sample."""
    u1, u2, phase = _hash_to_uniforms(terms, seed_pair[0])
    u3, u4, _ = _hash_to_uniforms(terms, seed_pair[1])
    # Each is the sum of two exponential variates, so both are Gamma(2, 1).
    step_size = -np.log(u1 * u2)
    scale = -np.log(u3 * u4)
    steps = np.floor(log_weights / step_size + phase)
    return scale * np.exp(-step_size * (steps - phase + 1)), steps


def _fingerprint_chunk(texts: pa.Array, num_samples: int, ngram_size: int) -> pa.Array:
    terms, counts, offsets = unique_per_segment(
        *TokenizedTexts(texts).ngrams(ngram_size)
    )
    _, first_indices, inverse = np.unique(
        mix(terms) + counts.view(np.uint64), return_index=True, return_inverse=True
    )
    terms = terms[first_indices]
    log_weights = np.log1p(np.log(counts[first_indices])).astype(np.float32)
    term_indices = np.arange(len(terms))
    signatures = np.empty((len(texts), num_samples), ">u2")
    for sample, seed_pair in enumerate(
        generate_seeds(2 * num_samples).reshape(num_samples, 2)
    ):
        arrival_times, steps = _draw_weighted_sample(terms, log_weights, seed_pair)
        # Positive floats sort like their bit patterns, so one minimum finds both the earliest arrival and its term.
        packed_keys = arrival_times.view(np.int32).astype(np.int64) << 32 | term_indices
        min_indices = (
            np.minimum.reduceat(packed_keys[inverse], offsets[:-1]) & 0xFFFFFFFF
        )
        signatures[:, sample] = (
            mix(
                mix(terms[min_indices] + seed_pair[0])
                + steps[min_indices].astype(np.uint64)
            )
            >> 48
        )
    return pa.array([row.tobytes().hex() for row in signatures], pa.string())


def fingerprint_array(
    texts: pa.Array, num_samples: int = NUM_SAMPLES, ngram_size: int = 1
) -> pa.Array:
    """Compute the same values as `fingerprint` for a non-empty Arrow array inside a task."""
    return map_chunks(
        lambda chunk: _fingerprint_chunk(chunk, num_samples, ngram_size),
        texts,
        chunk_bytes=_CHUNK_BYTES,
    )


def fingerprint(
    text: Column | str, num_samples: int = NUM_SAMPLES, ngram_size: int = 1
) -> Column:
    """Compute a fingerprint of the full text: `num_samples` weighted term samples, four hex digits each.

    A term is an n-gram of `ngram_size` words. Every row gets a fingerprint that depends only on its own
    text. Null, empty and blank texts share one fingerprint, which is dissimilar to all others.
    """
    if num_samples < 1 or ngram_size < 1:
        raise ValueError("samples and term_words must be positive")

    @arrow_udf("string")
    def weighted_samples(texts: pa.Array) -> pa.Array:
        return fingerprint_array(texts, num_samples, ngram_size)

    return weighted_samples(text)


def estimate_similarity(fingerprint_a: str, fingerprint_b: str) -> Column:
    """Return the fraction of matching samples between two fingerprint columns, or null if either is null.

    This estimates the generalised Jaccard similarity with a standard error of at most 0.5 / sqrt(num_samples).
    """
    # Cast to binary so that substring can slice without scanning characters from the start.
    bytes_a, bytes_b = (
        col(name).cast("binary") for name in (fingerprint_a, fingerprint_b)
    )

    def samples_match(start: Column) -> Column:
        return substring(bytes_a, start, SAMPLE_DIGITS) == substring(
            bytes_b, start, SAMPLE_DIGITS
        )

    starts = sequence(lit(1), length(fingerprint_a), lit(SAMPLE_DIGITS))
    return aggregate(
        starts, lit(0), lambda acc, start: acc + samples_match(start).cast("int")
    ) / size(starts)

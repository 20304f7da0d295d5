"""Text features for the quality ranker: ratios and scaled counts, each in [0, 1].

No feature depends on a language-specific vocabulary.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kindred.llm.arrays import unique_per_segment, reduce_segments
from kindred.llm.words import TokenizedTexts

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": rb"#$%&*+<=>@\^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}

# Each metric is expanded into ramp functions between these knots, so the ranker can learn a piecewise linear response.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1], np.float32)


def _byte_class_mask(*class_names: str) -> np.ndarray:
    """Return a boolean mask of the byte values that belong to any of the given classes."""
    return np.isin(
        np.arange(256), list(b"".join(_BYTE_CLASSES[name] for name in class_names))
    )


def measures(texts: pa.Array) -> np.ndarray:
    """Compute one row of quality metrics for each full text, treating null as empty."""
    words = TokenizedTexts(texts)
    histograms = np.array(
        [
            np.bincount(words.data[start + 1 : end], minlength=256)
            for start, end in pairwise(words.byte_bounds)
        ]
    )
    byte_freqs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    second_bytes = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    is_upper = _byte_class_mask("upper_case")
    is_letter = _byte_class_mask("lower_case", "upper_case", "beyond_ascii")
    _, term_counts, distinct_bounds = unique_per_segment(hashes, words.bounds)
    trigrams, trigram_bounds = words.ngrams(3)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.bounds] = False

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, words.bounds) / n_words

    metrics = {name: byte_freqs @ _byte_class_mask(name) for name in _BYTE_CLASSES} | {
        "byte_entropy": -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(
            axis=1
        )
        / 8,
        "length": np.log2(n_words) / 16,
        "lines_per_word": (histograms[:, ord("\n")] + 1) / n_words,
        "word_length": average_over_words(lengths) / 16,
        "short_words": average_over_words((lengths <= 3) & is_letter[first_bytes]),
        "long_words": average_over_words(lengths > 20),
        "non_words": average_over_words(~is_letter[first_bytes]),
        "capitalised_words": average_over_words(is_upper[first_bytes]),
        "shouted_words": average_over_words(
            is_upper[first_bytes] & is_upper[second_bytes] & (lengths > 1)
        ),
        "words_before_stop": average_over_words(_byte_class_mask("stops")[last_bytes]),
        "words_before_symbol": average_over_words(
            _byte_class_mask("symbols", "exclamations")[last_bytes]
        ),
        "stuttered_words": average_over_words(repeats_previous[:-1]),
        "repeated_words": (words.counts - np.diff(distinct_bounds)) / n_words,
        "top_word": (reduce_segments(np.maximum, term_counts, distinct_bounds) - 1)
        / n_words,
        "repeated_trigrams": 1
        - np.diff(unique_per_segment(trigrams, trigram_bounds)[2])
        / np.diff(trigram_bounds),
    }
    return np.column_stack(list(metrics.values())).clip(0, 1).astype(np.float32)


def features(metrics: np.ndarray) -> np.ndarray:
    """Expand each row of metrics into piecewise linear features, one per metric and knot interval."""
    ramps = (metrics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS)
    return ramps.clip(0, 1).reshape(len(metrics), -1)

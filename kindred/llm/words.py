"""Vectorized word tokenization and hashing of Arrow string arrays, without a Python object per word.

A word is a run of characters other than the space and U+0009 to U+000D. A null text has no words.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kindred.llm.arrays import SpanHashes, lengths_to_offsets, mix, concat_ranges

# Bytes of text per input batch and per processing chunk. These bound task memory, but a document is never split.
BATCH_BYTES = 6 << 20
CHUNK_BYTES = 1 << 20

# Added to each row's text size, so that a chunk of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 64

# Words up to this length use vectorized hashing, eight bytes at a time; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    num_chunks = max(1, round(offsets[-1] / chunk_bytes))
    split_points = np.flatnonzero(
        np.diff(offsets[:-1] * num_chunks // offsets[-1], prepend=-1, append=-1)
    )
    return [slice(start, end) for start, end in pairwise(split_points.tolist())]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a `text` column at row boundaries into non-empty chunks of about `chunk_bytes` each."""
    for batch in batches:
        for rows in _chunk_slices(batch["text"], chunk_bytes):
            yield batch[rows]


def map_chunks(
    func: Callable[..., pa.Array],
    texts: pa.Array,
    *columns: pa.Array,
    chunk_bytes: int = CHUNK_BYTES
) -> pa.Array:
    """Apply `func` to `texts` and `columns` one chunk at a time. `func` must return one value per row."""
    slices = _chunk_slices(texts, chunk_bytes)
    return pa.concat_arrays(
        [func(*(column[rows] for column in (texts, *columns))) for rows in slices]
    )


def to_space_prefixed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each prefixed with a space, and the text offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    prefixed = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), space
    )
    offsets = np.frombuffer(prefixed.buffers()[1], np.int64, len(prefixed) + 1)
    return np.frombuffer(prefixed.buffers()[2], np.uint8, offsets[-1]), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """Texts split into words: word `i` is `data[starts[i]:ends[i]]`, and `bounds` holds the per-text word offsets."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_space_prefixed_bytes(texts)
        word_boundaries = np.flatnonzero(
            np.diff(is_space(self.data), prepend=True, append=True)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            blocks = (
                uint64_view[self.starts[remaining] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = mix(mix(hashes[remaining]) ^ blocks)
            remaining = remaining[lengths[remaining] > offset + 8]
        for index in remaining.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of `length` words, and the per-text offsets into them.

        A shorter text, even one without words, produces a single n-gram covering all its words.
        """
        counts = np.maximum(self.counts - length + 1, 1)
        lengths = np.repeat(np.minimum(self.counts, length), counts)
        return SpanHashes(self.hashes()).of(
            concat_ranges(self.bounds[:-1], counts), lengths
        ), lengths_to_offsets(counts)

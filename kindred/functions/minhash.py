"""MinHash signatures, LSH banding and signature comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, arrow_udf, expr, size, zip_with

from kindred.functions.murmur3 import hash32, hash128
from kindred.settings import DEFAULT_BANDING, NUM_HASHES, Banding

# Limits the hash values a task holds in memory at once (8 MB), regardless of list length.
_HASHES_PER_CHUNK = 1 << 21


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split flat values into Arrow lists of the given lengths; a length of 0 yields null."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(lengths == 0))


def compute_segment_signatures(
    items: pa.Array, lengths: np.ndarray, num_hashes: int
) -> pa.Array:
    """Compute the MinHash signature of each contiguous segment of non-null strings; null for an empty segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    min_hashes = np.full((len(lengths), num_hashes), np.iinfo(np.int32).max, np.int32)
    chunk_size = max(1, _HASHES_PER_CHUNK // num_hashes)
    for chunk_start in range(0, len(items), chunk_size):
        encoded = items.slice(chunk_start, chunk_size).dictionary_encode()
        hashes, codes = (
            hash32(encoded.dictionary, num_hashes),
            encoded.indices.to_numpy(),
        )
        segments, starts = np.unique(
            segment_ids[chunk_start : chunk_start + chunk_size], return_index=True
        )
        chunk_min_hashes = [
            hashes[segment_codes].min(axis=0)
            for segment_codes in np.split(codes, starts[1:])
        ]
        min_hashes[segments] = np.minimum(min_hashes[segments], chunk_min_hashes)
    has_signature = lengths > 0
    return _to_list_array(min_hashes[has_signature].ravel(), has_signature * num_hashes)


def signature(items: Column | str, num_hashes: int = NUM_HASHES) -> Column:
    """Compute a string set's MinHash signature: the minimum signed MurmurHash3 per seed, starting at seed 0.

    Returns null for an empty set. `items` must not contain nulls; use `item_set` to remove them.
    """

    @arrow_udf("array<int>")
    def minhash(sets: pa.Array) -> pa.Array:
        return compute_segment_signatures(
            sets.flatten(), sets.value_lengths().fill_null(0).to_numpy(), num_hashes
        )

    return minhash(items)


def hash_bands(signatures: pa.Array, banding: Banding) -> pa.Array:
    """Hash each band of each signature to a bucket key: the hex 128-bit MurmurHash3 of its big-endian values."""
    has_signature = signatures.is_valid().to_numpy(zero_copy_only=False)
    if not has_signature.any():
        return pa.nulls(len(signatures), pa.list_(pa.string()))
    values = (
        signatures.flatten()
        .to_numpy()
        .reshape(has_signature.sum(), -1)[:, banding.first_seed : banding.num_hashes]
    )
    digests = hash128(
        values.astype(">i4")
        .reshape(len(values) * banding.bands, banding.rows)
        .view(np.uint8)
    )
    hex_digests = pa.array(
        np.frombuffer(digests.tobytes().hex().encode(), "S32"), pa.binary(32)
    )
    return _to_list_array(hex_digests.cast(pa.string()), has_signature * banding.bands)


def bucket_hashes(
    signatures: Column | str, banding: Banding = DEFAULT_BANDING
) -> Column:
    """Return the LSH bucket hashes of a signature in band order, or null for a null signature."""

    @arrow_udf("array<string>")
    def band(batch: pa.Array) -> pa.Array:
        return hash_bands(batch, banding)

    return band(signatures)


def agreeing(signature_a: Column | str, signature_b: Column | str) -> Column:
    """Count the positions at which two signatures match; the matching fraction estimates Jaccard similarity."""
    return size(
        array_remove(zip_with(signature_a, signature_b, lambda a, b: a == b), False)
    )


def has_band_collision(
    signature_a: str, signature_b: str, banding: Banding = DEFAULT_BANDING
) -> Column:
    """Check whether two signature columns have at least one identical band."""
    rows = banding.rows
    return expr(
        f"exists(sequence({banding.first_seed + 1}, {banding.num_hashes}, {rows}),"
        f" start -> slice({signature_a}, start, {rows}) = slice({signature_b}, start, {rows}))"
    )


def collision_probability(
    jaccard_col: str, banding: Banding = DEFAULT_BANDING
) -> Column:
    """Return the LSH collision probability of two sets, given their Jaccard similarity column."""
    return expr(f"1 - pow(1 - pow({jaccard_col}, {banding.rows}), {banding.bands})")

"""Vectorized implementation of standard MurmurHash3.

Spark's built-in `hash` uses a fixed seed and non-standard handling of trailing bytes, so it cannot produce
signatures and bucket hashes that are compatible with other implementations.
"""

import numpy as np
import pyarrow as pa

# MurmurHash3 multipliers: two for block mixing and two for finalization, per word size.
_MIX_32 = (0xCC9E2D51, 0x1B873593)
_FINAL_32 = (0x85EBCA6B, 0xC2B2AE35)
_MIX_64 = (0x87C37B91114253D5, 0x4CF5AD432745937F)
_FINAL_64 = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)

# Number of hash states updated per chunk, sized to fit in the CPU cache.
_STATES_PER_CHUNK = 1 << 16


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    """Rotate the bits of each value left, in place."""
    high_bits = values >> (8 * values.itemsize - bits)
    values <<= bits
    values |= high_bits
    return values


def _mix_blocks(
    blocks: np.ndarray, multipliers: tuple[int, int], bits: int
) -> np.ndarray:
    return _rotate_left(blocks * multipliers[0], bits) * multipliers[1]


def _finalize(
    state: np.ndarray, multipliers: tuple[int, int], shifts: tuple[int, int, int]
) -> np.ndarray:
    for shift, multiplier in zip(shifts, multipliers):
        state ^= state >> shift
        state *= multiplier
    state ^= state >> shifts[-1]
    return state


def hash32(strings: pa.Array, num_seeds: int) -> np.ndarray:
    """Compute x86_32 hashes for seeds 0 to `num_seeds - 1`, returning one int32 row per non-null string."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    padded = data.to_pybytes() + bytes(4)
    blocks_by_offset = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    all_lengths = np.diff(offsets)
    rows_by_length_desc = np.argsort(-all_lengths, kind="stable")

    hashes = np.empty((len(strings), num_seeds), np.uint32)
    chunk_size = max(1, _STATES_PER_CHUNK // num_seeds)
    for chunk_start in range(0, len(strings), chunk_size):
        rows = rows_by_length_desc[chunk_start : chunk_start + chunk_size]
        starts, lengths = offsets[rows], all_lengths[rows]
        state = np.tile(np.arange(num_seeds, dtype=np.uint32), (len(rows), 1))
        for position in range(0, lengths[0] - 3, 4):
            active_state = state[: np.count_nonzero(lengths >= position + 4)]
            active_state ^= _mix_blocks(
                blocks_by_offset[starts[: len(active_state)] + position], _MIX_32, 15
            )[:, None]
            _rotate_left(active_state, 13)
            active_state *= 5
            active_state += 0xE6546B64
        tail_lengths = lengths % 4
        tails = blocks_by_offset[starts + lengths - tail_lengths] & (
            (1 << 8 * tail_lengths) - 1
        ).astype(np.uint32)
        state ^= (_mix_blocks(tails, _MIX_32, 15) ^ lengths.astype(np.uint32))[:, None]
        hashes[rows] = _finalize(state, _FINAL_32, (16, 13, 16))
    return hashes.view(np.int32)


def hash128(messages: np.ndarray) -> np.ndarray:
    """Compute the x64_128 digest (seed 0) of each row of a byte matrix, as two little-endian words per row."""
    count, length = messages.shape
    padded = np.zeros((count, length // 16 * 16 + 16), np.uint8)
    padded[:, :length] = messages
    blocks = padded.view("<u8")
    low, high = np.zeros((2, count), np.uint64)
    for block in range(length // 16 + 1):
        is_full_block = block < length // 16
        low ^= _mix_blocks(blocks[:, 2 * block], _MIX_64, 31)
        if is_full_block:
            low = (_rotate_left(low, 27) + high) * 5 + 0x52DCE729
        high ^= _mix_blocks(blocks[:, 2 * block + 1], _MIX_64[::-1], 33)
        if is_full_block:
            high = (_rotate_left(high, 31) + low) * 5 + 0x38495AB5
    low ^= length
    high ^= length
    low += high
    high += low
    low, high = (_finalize(half, _FINAL_64, (33, 33, 33)) for half in (low, high))
    low += high
    high += low
    return np.column_stack([low, high]).astype("<u8")

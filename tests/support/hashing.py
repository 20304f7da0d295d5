"""Scalar reference implementation of MurmurHash3 using plain Python integers."""

import struct
from functools import cache


def _rotate(value: int, bits: int, width: int) -> int:
    value %= 1 << width
    return (value << bits | value >> (width - bits)) % (1 << width)


def murmur32(data: bytes, seed: int) -> int:
    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            _rotate(int.from_bytes(block, "little") * 0xCC9E2D51, 15, 32)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (_rotate(state, 13, 32) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    state ^= state >> 16
    return state - 2**32 if state >= 2**31 else state


def murmur128(data: bytes) -> str:
    def fmix64(state: int) -> int:
        state = (state ^ state >> 33) * 0xFF51AFD7ED558CCD % 2**64
        state = (state ^ state >> 33) * 0xC4CEB9FE1A85EC53 % 2**64
        return state ^ state >> 33

    low = high = 0
    for start in range(0, len(data), 16):
        is_full_block = start + 16 <= len(data)
        k1, k2 = struct.unpack("<QQ", data[start : start + 16].ljust(16, b"\0"))
        low ^= _rotate(k1 * 0x87C37B91114253D5, 31, 64) * 0x4CF5AD432745937F % 2**64
        if is_full_block:
            low = ((_rotate(low, 27, 64) + high) * 5 + 0x52DCE729) % 2**64
        high ^= _rotate(k2 * 0x4CF5AD432745937F, 33, 64) * 0x87C37B91114253D5 % 2**64
        if is_full_block:
            high = ((_rotate(high, 31, 64) + low) * 5 + 0x38495AB5) % 2**64
    low, high = low ^ len(data), high ^ len(data)
    low, high = fmix64((low + high) % 2**64), fmix64((low + 2 * high) % 2**64)
    return struct.pack("<QQ", (low + high) % 2**64, (low + 2 * high) % 2**64).hex()


@cache
def _compute_hashes(item: str, run: int) -> bytes:
    return struct.pack(
        "128i",
        *(murmur32(item.encode(), seed) for seed in range(128 * run, 128 * run + 128)),
    )


@cache
def sign(items: frozenset[str], run: int = 0) -> tuple[int, ...]:
    """Return the MinHash signature using 128 seeds starting at `128 * run`, or an empty tuple for an empty set."""
    return tuple(
        map(
            min,
            zip(*(struct.unpack("128i", _compute_hashes(item, run)) for item in items)),
        )
    )


def bands(
    items: frozenset[str], rows: int = 8, run: int = 0
) -> set[tuple[int, tuple[int, ...]]]:
    signature = sign(items, run)
    return {
        (start // rows, signature[start : start + rows])
        for start in range(0, len(signature), rows)
    }


def entries(
    pid: int, items: frozenset[str], rows: int = 8
) -> list[tuple[int, str, int]]:
    return [
        (band, murmur128(struct.pack(f">{rows}i", *values)), pid)
        for band, values in bands(items, rows)
    ]

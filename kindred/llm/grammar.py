"""Re-Pair compression of one shard's token ids (Larsson and Moffat, DCC 1999).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. To allow vectorization,
each pass replaces many pairs. Where two overlap, the more frequent one takes priority, as it would
if they were replaced one at a time.
"""

from dataclasses import dataclass

import numpy as np

from kindred.llm.arrays import lengths_to_offsets, concat_ranges

# A rule takes as much storage as four symbols, so it only saves space with five or more occurrences.
MIN_PAIR_FREQUENCY = 5

# Interval, in symbols, at which token offsets are stored to support random-access decoding.
CHECKPOINT_SYMBOLS = 256

# The limit on new rules per pass starts at the initial value and doubles each pass, up to the maximum.
_INITIAL_RULE_LIMIT = 1 << 12
_MAX_RULE_LIMIT = 1 << 14

# Compression stops after the first pass that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02

_SLOT_BITS = 18
_NO_PAIR = np.uint16(0xFFFF)


def _find_frequent_pairs(keys: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return up to `max_pairs` keys that occur at least `MIN_PAIR_FREQUENCY` times, most frequent first."""
    sorted_keys = np.sort(keys)
    frequent_keys = sorted_keys[MIN_PAIR_FREQUENCY - 1 :][
        sorted_keys[MIN_PAIR_FREQUENCY - 1 :] == sorted_keys[: 1 - MIN_PAIR_FREQUENCY]
    ]
    run_starts = np.flatnonzero(
        np.append(True, frequent_keys[1:] != frequent_keys[:-1])
    )[: len(frequent_keys)]
    counts = np.diff(run_starts, append=len(frequent_keys))
    return frequent_keys[run_starts[np.argsort(-counts, kind="stable")[:max_pairs]]]


def _find_pair_occurrences(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping occurrences of `pairs` in `keys`, and the pair index of each.

    Pairs are looked up in a hash table. On a collision, the less frequent pair is deferred to the next pass.
    """

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return (
            values * values.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits)
        ) >> bits - _SLOT_BITS

    hash_table = np.full(1 << _SLOT_BITS, len(pairs) - 1, np.uint16)
    np.minimum.at(
        hash_table, hash_to_slots(pairs), np.arange(len(pairs), dtype=np.uint16)
    )
    ranks = hash_table.take(hash_to_slots(keys))

    # All ranks are equal within a run of one symbol, so break ties in favour of even positions.
    padded = np.full(len(keys) + 2, _NO_PAIR)
    priority = padded[1:-1]
    priority[:] = ranks << 1 | (pairs.take(ranks) != keys) * _NO_PAIR
    priority[1::2] |= 1
    is_selected = (priority < padded[:-2]) & (priority < padded[2:])
    # Mask the neighbours of selected positions, so positions blocked only by those neighbours are selected too.
    padded[:-2] |= is_selected * _NO_PAIR
    padded[2:] |= is_selected * _NO_PAIR
    positions = np.flatnonzero((priority < padded[:-2]) & (priority < padded[2:]))
    return positions, ranks[positions].astype(np.int64)


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into a `sequence` of grammar symbols.

    The first symbols are terminals that map to the ids in `alphabet`. The rest are nonterminals that expand
    to a `left` symbol followed by a `right` symbol. `lengths` holds the number of ids each symbol expands to.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    checkpoints: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Build a grammar from a non-empty array of token ids."""
        is_used = np.zeros(int(ids.max()) + 1, bool)
        is_used[ids] = True
        alphabet = np.flatnonzero(is_used).astype(np.uint32)
        symbol_dtype, pair_dtype, bits = (
            (np.uint16, np.uint32, 16)
            if len(alphabet) <= 3 << 14
            else (np.uint32, np.uint64, 32)
        )
        sequence = (np.cumsum(is_used) - 1).astype(symbol_dtype).take(ids)
        rules = np.zeros(0, pair_dtype)
        lengths = np.ones(len(alphabet), np.uint32)
        rule_limit = _INITIAL_RULE_LIMIT
        while True:
            keys = sequence[:-1].astype(pair_dtype) << bits | sequence[1:]
            pairs = _find_frequent_pairs(
                keys, min(rule_limit, (1 << bits) - len(lengths))
            )
            if not len(pairs):
                break
            positions, ranks = _find_pair_occurrences(keys, pairs)
            is_frequent = np.bincount(ranks, minlength=len(pairs)) >= MIN_PAIR_FREQUENCY
            replace_mask = is_frequent[ranks]
            positions = positions[replace_mask]
            new_rules = pairs[is_frequent]
            sequence[positions] = (len(lengths) + np.cumsum(is_frequent) - 1).astype(
                symbol_dtype
            )[ranks[replace_mask]]
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[1:][positions] = False
            sequence = sequence.compress(keep_mask)
            lengths = np.append(
                lengths,
                lengths[new_rules >> bits] + lengths[new_rules.astype(symbol_dtype)],
            )
            rules = np.append(rules, new_rules)
            rule_limit = min(2 * rule_limit, _MAX_RULE_LIMIT)
            if len(positions) < _MIN_GAIN * len(sequence):
                break
        block_lengths = np.add.reduceat(
            lengths.take(sequence), np.arange(0, len(sequence), CHECKPOINT_SYMBOLS)
        )
        return cls(
            alphabet,
            (rules >> bits).astype(symbol_dtype),
            rules.astype(symbol_dtype),
            lengths,
            lengths_to_offsets(block_lengths),
            sequence,
        )

    def __len__(self) -> int:
        return int(self.checkpoints[-1])

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in `[start, end)`, reading and expanding only the overlapping checkpoint blocks."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"{start}:{end} is outside of {len(self)} tokens")
        start_block = np.searchsorted(self.checkpoints, start, "right") - 1
        end_block = np.searchsorted(self.checkpoints, end)
        symbols = self.sequence[
            start_block * CHECKPOINT_SYMBOLS : end_block * CHECKPOINT_SYMBOLS
        ].astype(np.int64)
        is_needed = np.zeros(len(self.lengths), bool)
        is_needed[symbols] = True
        offsets = lengths_to_offsets(self.lengths * is_needed)
        expansions = self._expand(
            np.flatnonzero(is_needed), offsets[:-1][is_needed], offsets[-1]
        )
        ids = expansions[concat_ranges(offsets[symbols], self.lengths[symbols])]
        return ids[
            start - self.checkpoints[start_block] : end - self.checkpoints[start_block]
        ]

    def _expand(
        self, symbols: np.ndarray, offsets: np.ndarray, num_tokens: int
    ) -> np.ndarray:
        """Expand `symbols` into an array of `num_tokens` ids, writing each expansion at its offset."""
        ids = np.empty(num_tokens, np.uint32)
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[offsets[is_terminal]] = self.alphabet[symbols[is_terminal]]
            rules = symbols[~is_terminal] - len(self.alphabet)
            offsets = offsets[~is_terminal]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            offsets = np.concatenate(
                [offsets, offsets + self.lengths[self.left[rules]]]
            )
        return ids

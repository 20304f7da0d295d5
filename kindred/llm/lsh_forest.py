"""A task-local, in-memory shard of a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree indexes a set under a label of several MinHash digits. The labels are kept sorted, so the
sets below any trie node form a contiguous range. A search starts with full labels and falls back
to shorter prefixes only while its estimated recall is below the target.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kindred.llm.arrays import (
    lengths_to_offsets,
    unique_per_segment,
    mix,
    concat_ranges,
    reduce_segments,
    generate_seeds,
)
from kindred.llm.words import TokenizedTexts

# A label is eight bytes: the tree index, followed by one byte from each of this many MinHash values.
LABEL_DIGITS = 7
_MAX_TREES = 256

# Number of shingles permuted per block, sized to fit in the CPU cache.
_BLOCK_SHINGLES = 1 << 16


@dataclass(frozen=True)
class LshForestConfig:
    """Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    `recall` is the fraction of each text's links that its search is expected to find.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                f"threshold must be in (0, 1], recall in (0, 1) and shingle_words positive: {self}"
            )
        if not 0 < self.trees <= _MAX_TREES or not self.shortest_prefix:
            raise ValueError(
                f"the recall must be within reach of the trees, of which there are 1 to 256: {self}"
            )

    def is_link(self, size_a: int, size_b: int, overlap: int) -> bool:
        """Return whether two sets of these sizes, with `overlap` shingles in common, meet the Jaccard threshold."""
        return overlap / (size_a + size_b - overlap) >= self.threshold

    def in_clique(self, hub_size: int, size: int, overlap: int) -> bool:
        """Return whether a set is close enough to a hub to guarantee a link with every other such set.

        The intersection of two sets is at least the hub minus the shingles either lacks, and their union is at
        most the hub plus those either adds. Each set must use less than half the slack that the threshold allows.
        """
        slack_used = hub_size - overlap + self.threshold * (size - overlap)
        return 2 * slack_used < (1 - self.threshold) * hub_size

    def miss_chance(
        self, score: float | np.ndarray, prefix_length: int
    ) -> float | np.ndarray:
        """Return the probability that two sets with this Jaccard score share no prefix of this length in any tree."""
        return (1 - score**prefix_length) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The minimum prefix length searched, at which even links right at the threshold meet the target recall."""
        lengths = range(1, LABEL_DIGITS + 1)
        return sum(
            self.miss_chance(self.threshold, length) <= 1 - self.recall
            for length in lengths
        )

    def estimated_recall(self, scores: np.ndarray, prefix_length: int) -> float:
        """Estimate the recall of a search that has found links with these scores at this prefix length.

        Each link is weighted by its inverse detection probability, and one extra link is assumed at the threshold.
        """
        miss_probs = self.miss_chance(np.append(scores, self.threshold), prefix_length)
        return len(miss_probs) / np.sum(1 / (1 - miss_probs))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes (at least one per text) and their segment bounds."""
        shingles, _, bounds = unique_per_segment(
            *TokenizedTexts(texts).ngrams(self.shingle_words)
        )
        return shingles, bounds

    def signatures(
        self, shingles: np.ndarray, bounds: np.ndarray, num_digits: int = LABEL_DIGITS
    ) -> np.ndarray:
        """Return the sets' bit-mixed MinHash values, indexed by digit, tree and set."""
        multipliers = generate_seeds(num_digits * self.trees).astype(np.uint32) | 1
        minima = np.full(
            (len(multipliers), len(bounds) - 1), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(shingles), _BLOCK_SHINGLES):
            block = shingles[start : start + _BLOCK_SHINGLES].astype(np.uint32) | 1
            sets = slice(
                np.searchsorted(bounds, start, "right") - 1,
                np.searchsorted(bounds, start + len(block)),
            )
            set_starts, permuted = np.maximum(bounds[sets] - start, 0), np.empty_like(
                block
            )
            block_minima = [
                np.minimum.reduceat(
                    np.multiply(block, multiplier, out=permuted), set_starts
                )
                for multiplier in multipliers
            ]
            np.minimum(minima[:, sets], block_minima, out=minima[:, sets])
        return mix(minima + generate_seeds(len(multipliers))[:, None]).reshape(
            num_digits, self.trees, -1
        )

    def top_nodes(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return, per set and tree, a hash identifying the highest trie node that a search for the set may visit."""
        return (
            self.signatures(shingles, bounds, self.shortest_prefix)
            .sum(axis=0)
            .T.view(np.int64)
        )

    def labels(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the label of each set in each tree."""
        labels = np.arange(self.trees, dtype=np.uint64)[:, None]
        for values in self.signatures(shingles, bounds):
            labels = labels << 8 | values >> 56
        return labels.T


class ForestShard:
    """A sorted trie index over one shard's sets, with their shingles for exact verification.

    Shingles present in a majority of the sets form the core. Each set is delta-encoded as its symmetric
    difference from the core, so the cost of verifying a near-duplicate scales with its edits, not its length.
    """

    def __init__(
        self, forest: LshForestConfig, sets: list[np.ndarray], labels: list[np.ndarray]
    ):
        self._forest = forest
        self._climb = range(LABEL_DIGITS, forest.shortest_prefix - 1, -1)
        all_labels = np.concatenate(labels)
        order = np.argsort(all_labels)
        self._labels = all_labels[order]
        self._owners = order // forest.trees
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._shingles, shingle_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._in_core = 2 * frequencies > len(sets)
        self._held = np.zeros(len(frequencies), np.int8)
        core = np.flatnonzero(self._in_core)
        edits = [
            np.setxor1d(ids, core, assume_unique=True)
            for ids in np.split(shingle_ids, np.cumsum(self._sizes[:-1]))
        ]
        self._edits = np.concatenate(edits)
        self._edit_bounds = lengths_to_offsets([len(set_edits) for set_edits in edits])

    def search(
        self, shingles: np.ndarray, labels: np.ndarray, among: int
    ) -> np.ndarray:
        """Search the first `among` sets and return the indices of those linked with the query set."""
        threshold = self._forest.threshold
        sizes = self._sizes[:among]
        pending = (
            np.minimum(sizes, len(shingles)) / np.maximum(sizes, len(shingles))
            >= threshold
        )
        scores = np.zeros(among)
        for prefix_length in self._climb:
            if not pending.any():
                break
            candidates = np.flatnonzero(
                self._below_prefixes(labels, prefix_length)[:among] & pending
            )
            scores[candidates], pending[candidates] = (
                self._exact_scores(shingles, candidates),
                False,
            )
            if (
                self._forest.estimated_recall(
                    scores[scores >= threshold], prefix_length
                )
                >= self._forest.recall
            ):
                break
        return np.flatnonzero(scores >= threshold)

    def _below_prefixes(self, labels: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return a mask of the sets that share a prefix of this length with any of the labels."""
        suffix_mask = np.uint64((1 << 8 * (LABEL_DIGITS - prefix_length)) - 1)
        starts = self._labels.searchsorted(labels & ~suffix_mask)
        ends = self._labels.searchsorted(labels | suffix_mask, "right")
        matched = np.zeros(len(self._sizes), bool)
        matched[self._owners[concat_ranges(starts, ends - starts)]] = True
        return matched

    def _exact_scores(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        indices = np.minimum(
            np.searchsorted(self._shingles, shingles), len(self._shingles) - 1
        )
        indices = indices[self._shingles[indices] == shingles]
        starts = self._edit_bounds[candidates]
        ends = self._edit_bounds[candidates + 1]
        self._held[indices] = np.where(self._in_core[indices], -1, 1)
        overlap_deltas = self._held[self._edits[concat_ranges(starts, ends - starts)]]
        self._held[indices] = 0
        overlap = self._in_core[indices].sum() + reduce_segments(
            np.add, overlap_deltas, lengths_to_offsets(ends - starts)
        )
        return overlap / (self._sizes[candidates] + len(shingles) - overlap)

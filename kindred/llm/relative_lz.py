"""Relative Lempel-Ziv parsing of word sequences (Kuruppu, Puglisi and Zobel, SPIRE 2010)."""

from bisect import bisect_left
from collections.abc import Iterator

Block = tuple[bytes, ...]


class ReferenceIndex:
    """A suffix array over blocks of words, used to find matches (LZ factors) of at least `min_words` words."""

    def __init__(self, min_words: int):
        self._min_words = min_words
        self._suffixes: list[Block] = []

    def add(self, block: Block) -> None:
        """Index the suffixes of a block that are long enough to start a factor."""
        for start in range(len(block) - self._min_words + 1):
            suffix = block[start:]
            self._suffixes.insert(bisect_left(self._suffixes, suffix), suffix)

    def _longest_factor(self, words: Block) -> int:
        """Return the length of the longest prefix of `words` found in the reference, or 0 if below `min_words`."""
        index = bisect_left(self._suffixes, words)
        longest = 0
        for suffix in self._suffixes[max(index - 1, 0) : index + 1]:
            if suffix[: self._min_words] == words[: self._min_words]:
                length = self._min_words
                max_length = min(len(suffix), len(words))
                while length < max_length and suffix[length] == words[length]:
                    length += 1
                longest = max(longest, length)
        return longest

    def factors(self, block: Block) -> Iterator[tuple[int, int]]:
        """Parse a block greedily from the left, yielding (start, end) for each factor of at least `min_words` words.

        A standard greedy parse resumes at the end of a factor, so it misses other matches that
        span that boundary. This parse resumes at the first window that crosses the boundary,
        so the factors cover every window that occurs in the reference.
        """
        start = 0
        while self._suffixes and start + self._min_words <= len(block):
            if length := self._longest_factor(block[start:]):
                yield start, start + length
                start += length - self._min_words
            start += 1

"""Blocking logic shared by the exact and approximate joins: only sets that share a blocking key are compared."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from kindred.operators.distinct_sets import DistinctSets, canonicalize_pairs
from kindred.plans.joins import self_join_on_keys, probe_join, with_side_suffix


class BlockingStrategy(ABC):
    """Base class for candidate generation: assign blocking keys to each set, then pair the sets that share a key."""

    keys: tuple[str, ...]

    # A SQL predicate on an entry. At least one entry of a candidate pair must satisfy it.
    active = "true"

    @abstractmethod
    def entries(self, sets: DataFrame) -> DataFrame:
        """Return one row per set (`set_id`) and blocking key, with any columns that `candidates` needs."""

    @abstractmethod
    def most_entries(self, sets: DistinctSets) -> int:
        """Return an upper bound on the row count of `entries`."""

    @abstractmethod
    def candidates(self, entry_pairs: DataFrame) -> DataFrame:
        """Reduce pairs of entries with the same key to the distinct set pairs that are worth scoring.

        The result must not depend on which side of a pair each entry is on.
        """

    def key_counts(self) -> DataFrame | None:
        """Return the estimated number of entries per key, if available without counting."""
        return None

    def coded(self, corpus: DistinctSets) -> DistinctSets | None:
        """Return the most compact lossless encoding of the corpus, if available without another pass."""
        return None

    def pairs(self, corpus: DistinctSets) -> DataFrame:
        """Return the candidate pairs (`set_a < set_b`) within a corpus."""
        return self.pairs_among(
            self.entries(corpus.sets), self.key_counts(), self.active
        )

    def pairs_among(
        self, entries: DataFrame, counts: DataFrame | None, active_predicate: str
    ) -> DataFrame:
        """Return the candidate pairs (`set_a < set_b`) among `entries`; see `self_join_on_keys` for the arguments."""
        return self.candidates(
            canonicalize_pairs(
                self_join_on_keys(entries, self.keys, counts, active_predicate)
            )
        )

    def matches(self, queries: DistinctSets, corpus: DistinctSets) -> DataFrame:
        """Return the candidate pairs between query sets (`set_a`) and corpus sets (`set_b`)."""
        probes = with_side_suffix(self.entries(queries.sets), "a", self.keys)
        entries = with_side_suffix(self.entries(corpus.sets), "b", self.keys)
        return self.candidates(
            probe_join(probes, entries, self.keys, self.most_entries(queries))
        )

"""Scaling benchmark to find the corpus size at which the index outperforms exhaustive search."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kindred.jobs.corpus import corpus_table
from kindred.jobs.index import build_index
from kindred.jobs.search import get_requested_sets
from kindred.operators.distinct_sets import DistinctSets, filter_by_threshold
from kindred.operators.exact_join import find_exact_set_matches
from kindred.operators.search import score_index_candidates
from kindred.plans.ranking import values_at_ranks
from kindred.plans.scratch import scratch_folder
from kindred.settings import NUM_HASHES, THRESHOLD
from kindred.sources.stored_index import StoredIndex
from kindred.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Relative corpus sizes to benchmark; the last value represents the full corpus.
STAGES = (1, 2, 5, 10, 20)

_REPORT_SCHEMA = (
    "stage int, playlists bigint, candidates bigint, lsh_hits bigint, naive_hits bigint,"
    " build_ms double, naive_ms double, lsh_ms double"
)


@dataclass(frozen=True)
class _SearchBenchmark:
    """Runs the same queries on corpora of different sizes. Duplicates are weighted instead of expanded into rows."""

    targets: DistinctSets
    threshold: float
    clock: Callable[[], float]

    def _timed(self, func: Callable, *args) -> tuple:
        start_time = self.clock()
        return func(*args), 1000.0 * (self.clock() - start_time)

    def _search_index(
        self, corpus: VersionedTable, index: StoredIndex
    ) -> tuple[int, int]:
        scored = self.targets.with_copies(
            score_index_candidates(self.targets, index, corpus), "a"
        )
        hits = when(col("jaccard") >= self.threshold, col("copies_a"))
        return tuple(
            total or 0 for total in scored.agg(F.sum("copies_a"), F.sum(hits)).first()
        )

    def _search_exhaustively(self, playlists: DataFrame) -> int:
        corpus = DistinctSets.of(playlists)
        matches = filter_by_threshold(
            find_exact_set_matches(self.targets, corpus, self.threshold),
            self.threshold,
            inclusive=False,
        )
        weighted_matches = corpus.with_copies(
            self.targets.with_copies(matches, "a"), "b"
        )
        return weighted_matches.selectExpr(
            "coalesce(sum(copies_a * copies_b), 0)"
        ).first()[0]

    def run(self, corpus: VersionedTable, self_match_count: int) -> tuple:
        """Return counts (excluding self-matches) and timings for one corpus. The index is deleted afterwards."""
        with scratch_folder(corpus.spark) as scratch_dir:
            index = StoredIndex(corpus.spark, f"{scratch_dir}/index")
            _, build_ms = self._timed(build_index, corpus.read(), index)
            naive_hits, naive_ms = self._timed(self._search_exhaustively, corpus.read())
            (candidates, lsh_hits), lsh_ms = self._timed(
                self._search_index, corpus, index
            )
        naive_hits -= self_match_count if self.threshold < 1 else 0
        return (
            candidates - self_match_count,
            lsh_hits - self_match_count,
            naive_hits,
            build_ms,
            naive_ms,
            lsh_ms,
        )


def measure_scaling(
    requests: DataFrame,
    playlists: DataFrame,
    output_dir: str,
    threshold: float = THRESHOLD,
    stages: Sequence[int] = STAGES,
    clock: Callable[[], float] = time.perf_counter,
) -> DataFrame:
    """Benchmark searches for all requested playlists on growing corpus subsets, taken in ascending pid order.

    Returns one row per `stage` with its `playlists` count, the timings `build_ms`, `naive_ms` and `lsh_ms`, and totals
    over all queries, excluding self-matches: index `candidates`, candidates at or above the threshold (`lsh_hits`) and
    exhaustive matches strictly above it (`naive_hits`). Timings are also saved as CSV to a new directory, `output_dir`.
    """
    benchmark = _SearchBenchmark(
        get_requested_sets(requests, playlists, NUM_HASHES), threshold, clock
    )
    total = playlists.count()
    sizes = [-(-total * stage // max(stages)) for stage in stages]
    max_pids = (
        values_at_ranks(playlists, "pid", sizes) if total else [None] * len(stages)
    )
    rows, already_loaded = {}, lit(False)
    with scratch_folder(playlists.sparkSession) as scratch_dir:
        corpus = corpus_table(playlists.sparkSession, f"{scratch_dir}/corpus")
        # Corpus writes are not timed, so each stage appends only its new playlists. The index is fully rebuilt.
        for i in sorted(range(len(stages)), key=sizes.__getitem__):
            in_stage = col("pid") <= max_pids[i]
            corpus.append(
                playlists.filter(in_stage & ~already_loaded).select("pid", "tracks")
            )
            already_loaded, self_match_count = (
                in_stage,
                benchmark.targets.lists.filter(in_stage & (col("size") > 0)).count(),
            )
            row = rows[i] = (
                stages[i],
                sizes[i],
                *benchmark.run(corpus, self_match_count),
            )
            log.info(
                "%d playlists: build %.0f ms, exhaustive search %.0f ms, index search %.0f ms",
                row[1],
                *row[-3:],
            )
    report = playlists.sparkSession.createDataFrame(
        [rows[i] for i in sorted(rows)], _REPORT_SCHEMA
    )
    timings = report.select("playlists", "build_ms", "naive_ms", "lsh_ms")
    timings.repartition(1).sortWithinPartitions("playlists").write.csv(
        output_dir, header=True
    )
    return report

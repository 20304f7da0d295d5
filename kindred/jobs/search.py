"""Batch jobs that process tables of search requests (`request_id`, `pid`, `tracks`)."""

import time
from collections.abc import Callable
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from kindred.operators.distinct_sets import DistinctSets, filter_by_threshold
from kindred.operators.search import (
    count_candidates,
    find_hits_exhaustively,
    rank_hits,
    score_index_candidates,
    search_one,
    search_one_exhaustively,
)
from kindred.plans.joins import broadcast_or_salted_join, semi_join
from kindred.plans.pruning import Table, read_all_rows, prune_by_keys
from kindred.plans.scratch import evaluate_and_count, materialize_with_count
from kindred.settings import THRESHOLD
from kindred.sources.stored_index import Index


def _select_pid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("pid IS NOT NULL").selectExpr(
        "request_id", "pid", "pid AS query"
    )


def _write_unknown_targets(
    requests: DataFrame, targets: DistinctSets, reports: str
) -> None:
    unmatched = broadcast_or_salted_join(
        requests,
        targets.lists.select("pid"),
        targets.list_count,
        "pid",
        "request_id",
        "left_anti",
    )
    unmatched.select("request_id", "pid").write.json(f"{reports}/unknown_targets")


def get_requested_sets(
    requests: DataFrame, playlists: Table, num_hashes: int
) -> DistinctSets:
    """Return the distinct track sets of the requested playlists, with their MinHash signatures."""
    pids = requests.select("pid")
    requested_playlists = prune_by_keys(playlists, pids, pids.count())
    if isinstance(playlists, DataFrame):
        requested_playlists = semi_join(requested_playlists, pids, "pid")
    return DistinctSets.of(requested_playlists, num_hashes)


def search_index(
    requests: DataFrame,
    playlists: Table,
    index: Index,
    threshold: float = THRESHOLD,
    reports: str | None = None,
) -> DataFrame:
    """Search the index for playlists similar to each requested one, returning `request_id`, `pid`, `jaccard`, `rank`.

    If `reports` is given, it must be a new directory. Two NDJSON reports are written to it:
    `unknown_targets` (requests for unknown playlists) and `candidates` (candidate counts per target).
    """
    requests = _select_pid_requests(requests)
    targets = get_requested_sets(requests, playlists, index.banding.num_hashes)
    scored, count = materialize_with_count(
        score_index_candidates(targets, index, playlists, index.banding)
    )
    if reports:
        _write_unknown_targets(requests, targets, reports)
        count_candidates(targets, scored).write.json(f"{reports}/candidates")
    return rank_hits(requests, targets, filter_by_threshold(scored, threshold), count)


def search_exhaustively(
    requests: DataFrame,
    playlists: DataFrame,
    threshold: float = THRESHOLD,
    inclusive: bool = False,
    reports: str | None = None,
) -> DataFrame:
    """Like `search_index`, but find every playlist above the threshold (or at it, if `inclusive`) without an index."""
    requests = _select_pid_requests(requests)
    corpus = DistinctSets.of(playlists)
    targets = corpus.restricted_to(requests)
    if reports:
        _write_unknown_targets(requests, targets, reports)
    return rank_hits(
        requests,
        targets,
        *materialize_with_count(
            find_hits_exhaustively(targets, corpus, threshold, inclusive)
        ),
    )


def search_by_tracks(
    requests: DataFrame, playlists: Table, index: Index, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ranked hits for the requests that provide `tracks` instead of a `pid`."""
    requests = requests.filter("pid IS NULL").selectExpr("*", "request_id AS query")
    query_sets = DistinctSets.of(
        requests.selectExpr("query AS pid", "tracks"), index.banding.num_hashes
    )
    hits = filter_by_threshold(
        score_index_candidates(query_sets, index, playlists, index.banding), threshold
    )
    return rank_hits(requests, query_sets, *materialize_with_count(hits))


def measure_latency(
    requests: DataFrame,
    playlists: Table,
    index: Index,
    runs: int = 20,
    clock: Callable[[], float] = time.perf_counter,
) -> DataFrame:
    """Measure end-to-end latency of single searches, returning `runs`, `hits`, `median_ms` and `p95_ms` per `method`.

    The methods are interleaved on the same targets, sampled by hash from the requested playlists. Each method's
    first search is a warm-up and is excluded. The result is empty if no request refers to a known playlist.
    """
    methods: dict[str, Callable[[int], DataFrame]] = {
        "index": lambda pid: search_one(playlists, index, pid, banding=index.banding)[
            0
        ],
        "exhaustive": lambda pid: search_one_exhaustively(
            playlists, pid, inclusive=True
        ),
    }
    known_pids = (
        read_all_rows(playlists).select("pid").intersect(requests.select("pid"))
    )
    target_pids = [
        row.pid for row in known_pids.orderBy(xxhash64("pid")).take(runs + 1)
    ]
    timings = []
    for run, pid in enumerate(islice(cycle(target_pids), runs + 1)):
        for method, search in methods.items():
            start_time = clock()
            hit_count = evaluate_and_count(search(pid))
            timings.append((method, run, hit_count, 1000.0 * (clock() - start_time)))
    timings_df = requests.sparkSession.createDataFrame(
        timings, "method string, run int, hits bigint, ms double"
    )
    metrics = (
        "count(*) AS runs",
        "sum(hits) AS hits",
        "median(ms) AS median_ms",
        "percentile(ms, 0.95) AS p95_ms",
    )
    return timings_df.filter("run > 0").groupBy("method").agg(*map(expr, metrics))

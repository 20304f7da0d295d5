"""Quality checks for approximate and ML-based queries. Each check is named after its query."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.brute_force import (
    Expected,
    sort_by_score,
    jaccard,
    rank_neighbours,
    find_similar_pairs,
)


def _get_scores_by_pair(rows: list[tuple]) -> dict[tuple, float]:
    pairs = {(a, b): score for a, b, score in rows}
    assert len(pairs) == len(rows) and all(a < b for a, b in pairs)
    return pairs


def _assert_close_pairs_found(found: dict, truth: dict) -> None:
    close_pairs = {pair for pair, score in truth.items() if score >= 0.85}
    assert len(close_pairs - found.keys()) <= 2 + 0.05 * len(close_pairs)
    assert all(found.get(pair) == 1 for pair in close_pairs if truth[pair] == 1)


def pairs_high_recall(rows, expected: Expected):
    found = _get_scores_by_pair(rows)
    truth = expected.true_pairs
    assert found.items() <= truth.items()
    assert len(found) >= 0.9 * len(truth)
    _assert_close_pairs_found(found, truth)


def pairs_from_sketches(rows, expected: Expected):
    found = _get_scores_by_pair(rows)
    assert all(0.5 <= estimate <= 1 for estimate in found.values())
    errors = [
        abs(found[a, b] - jaccard(expected.eligible[a], expected.eligible[b]))
        for a, b in found
    ]
    assert sum(error > 0.15 for error in errors) <= 2 + 0.02 * len(errors)
    _assert_close_pairs_found(found, expected.true_pairs)


def document_pairs(rows, expected: Expected):
    tokens_by_doc = {
        row["doc_id"]: re.findall(r"[^ \t\n\r]+", row["text"] or "")
        for row in expected.table("documents")
    }
    truth = find_similar_pairs(
        {
            doc_id: frozenset(tokens)
            for doc_id, tokens in tokens_by_doc.items()
            if len(tokens) >= 20
        },
        0.5,
    )
    assert _get_scores_by_pair(rows).items() <= truth.items()
    _assert_close_pairs_found(_get_scores_by_pair(rows), truth)


def eval_sampled_recall(rows, expected: Expected):
    truth = rank_neighbours(expected.true_pairs)
    found = rank_neighbours(expected.found_pairs)
    num_eligible = len(expected.eligible)
    sample = {row[0] for row in rows}
    assert sample <= expected.eligible.keys() and abs(
        len(sample) - num_eligible / 10
    ) <= 2 + 1.5 * math.sqrt(num_eligible)
    assert sorted(rows) == [
        (pid, len(truth[pid]), len(found[pid])) for pid in sorted(sample)
    ]


def corpus_profile_approx(rows, expected: Expected):
    [(num_playlists, num_entries, num_tracks, num_sets, *percentiles)] = rows
    lengths = [len(tracks) for tracks in expected.lists.values()]
    assert (num_playlists, num_entries) == (len(lengths), sum(lengths))
    assert num_tracks == pytest.approx(
        len(frozenset().union(*expected.sets.values())), rel=0.04
    )
    assert num_sets == pytest.approx(
        len(set(filter(None, expected.sets.values()))), rel=0.04
    )
    for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
        assert value in (lengths or [None])
        assert (
            sum(length < value for length in lengths)
            <= (quantile + 0.005) * num_playlists
        )
        assert (
            sum(length <= value for length in lengths)
            >= (quantile - 0.005) * num_playlists
        )


def frequent_tracks_approx(rows, expected: Expected):
    pids_by_track = defaultdict(list)
    for row in expected.table("track_adds"):
        pids_by_track[row["track_uri"]].append(row["pid"])
    pids_by_track.pop(None, None)
    total = sum(map(len, pids_by_track.values()))
    frequent = sorted(
        track for track in pids_by_track if 1000 * len(pids_by_track[track]) >= total
    )
    assert sorted(rows) == [
        (t, len(pids_by_track[t]), pytest.approx(len(set(pids_by_track[t])), rel=0.04))
        for t in frequent
    ]


def search_latency_report(rows, expected: Expected):
    exhaustive, index = sorted(rows)
    assert (exhaustive[:2], index[:2]) == (("exhaustive", 20), ("index", 20))
    assert 0 < index[2] <= exhaustive[2]
    assert all(0 < median <= p95 for *_, median, p95 in rows)


def search_scaling_report(rows, expected: Expected):
    pids = sorted(expected.sets)
    targets = {
        request["pid"] for request in expected.table("search_requests")
    } & expected.sets.keys()
    candidate_pairs = {
        (pid, other)
        for pid in targets
        for other in expected.colliding_with(expected.sets[pid], pid)
    }
    for row, stage in zip(sorted(rows), (1, 2, 5, 10, 20), strict=True):
        indexed_pids = pids[: math.ceil(len(pids) * stage / 20)]
        scores = {
            (a, b): jaccard(expected.sets[a], expected.sets[b])
            for a in targets
            for b in indexed_pids
            if a != b
        }
        candidate_scores = [scores[pair] for pair in candidate_pairs & scores.keys()]
        hit_counts = sum(score >= 0.5 for score in candidate_scores), sum(
            score > 0.5 for score in scores.values()
        )
        assert row[:5] == (stage, len(indexed_pids), len(candidate_scores), *hit_counts)
        assert min(row[5:]) > 0


def neighbour_graph(rows, expected: Expected):
    truth = rank_neighbours(expected.loose_pairs)
    found = defaultdict(list)
    for pid, neighbour, score, rank in sorted(rows, key=lambda row: row[3]):
        found[pid].append((neighbour, score))
        assert rank == len(found[pid]) <= 10
    assert all(
        hits == sort_by_score(hits) and set(hits) <= set(truth[pid])
        for pid, hits in found.items()
    )
    assert all(found[pid][0][1] == 1 for pid, hits in truth.items() if hits[0][1] == 1)
    is_recalled = [
        hit in found[pid] for pid, hits in truth.items() for hit in hits[:10]
    ]
    assert sum(is_recalled) >= 0.97 * len(is_recalled)


def playlist_communities(rows, expected: Expected):
    community_by_pid = {pid: label for pid, label, _ in rows}
    assert all(
        community_by_pid[a] == community_by_pid[b] for a, b in expected.found_pairs
    )
    assert_broad_and_cohesive(rows, expected)


def assert_broad_and_cohesive(rows, expected: Expected):
    community_by_pid = {pid: label for pid, label, _ in rows}
    assert sorted(row[0] for row in rows) == sorted(expected.sets)
    sizes = Counter(community_by_pid.values())
    assert all(
        size == sizes[label] and community_by_pid[label] == label <= pid
        for pid, label, size in rows
    )
    # Communities must be coarse-grained with no giant one, and playlists sharing a track should mostly share a community.
    assert len(sizes) <= len(rows) / 5 and max(sizes.values(), default=0) <= 0.7 * len(
        rows
    )
    community_counts_by_track = defaultdict(Counter)
    for pid, items in expected.eligible.items():
        for track in items:
            community_counts_by_track[track][community_by_pid[pid]] += 1
    intra_community_pairs = sum(
        math.comb(count, 2)
        for counts in community_counts_by_track.values()
        for count in counts.values()
    )
    assert intra_community_pairs >= 0.5 * sum(
        math.comb(counts.total(), 2) for counts in community_counts_by_track.values()
    )


def learn_recommendations(rows, expected: Expected):
    train, holdout = expected.holdout
    popularity = Counter(track for tracks in train.values() for track in tracks)
    popular_tracks = [track for track, _ in sort_by_score(popularity.items())]
    recommendations = defaultdict(list)
    for pid, *recommendation in sorted(rows):
        recommendations[pid].append(recommendation)
    assert recommendations.keys() <= train.keys()
    hits = baseline_hits = 0
    for pid, train_tracks in train.items():
        tracks, scores = {track for _, track, _ in recommendations[pid]}, [
            score for _, _, score in recommendations[pid]
        ]
        assert len(tracks) == min(10, len(popular_tracks) - len(train_tracks))
        assert [rank for rank, _, _ in recommendations[pid]] == list(
            range(1, len(tracks) + 1)
        )
        assert tracks <= popularity.keys() and not tracks & train_tracks
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += len(tracks & holdout[pid])
        baseline_tracks = [
            track
            for track in popular_tracks[: len(train_tracks) + 10]
            if track not in train_tracks
        ]
        baseline_hits += len(holdout[pid].intersection(baseline_tracks[:10]))
    assert hits >= 1.2 * baseline_hits


def learn_hybrid_score(rows, expected: Expected):
    artist_by_track = {
        row["track_uri"]: row["artist_uri"] for row in expected.table("track_catalog")
    }
    reviews = sorted(tuple(row.values()) for row in expected.table("pair_reviews"))
    reviews = [
        row for row in reviews if row[1] in expected.sets and row[2] in expected.sets
    ]
    features = np.zeros((len(reviews), 3))
    for i, (_, a, b, _) in enumerate(reviews):
        artists = [
            frozenset(map(artist_by_track.get, expected.sets[pid])) - {None}
            for pid in (a, b)
        ]
        features[i] = 1, jaccard(expected.sets[a], expected.sets[b]), jaccard(*artists)
    labelled_indices = [i for i, row in enumerate(reviews) if row[3] is not None]
    x = features[labelled_indices]
    y = np.array([reviews[i][3] for i in labelled_indices], float)
    weights = np.zeros(3)
    for _ in range(50 if labelled_indices else 0):
        prob = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (prob - y) / len(y) + 2e-4 * weights
        weights -= np.linalg.solve(
            (x.T * prob * (1 - prob)) @ x / len(y) + 2e-4 * np.eye(3), gradient
        )
    probs = 1 / (1 + np.exp(-features @ weights))
    expected_rows = [
        (row[0], *f[1:], pytest.approx(prob, rel=1e-3))
        for row, f, prob in zip(reviews, features, probs)
    ]
    assert sorted(rows) == expected_rows


def learn_audio_segments(rows, expected: Expected):
    audio = {
        row["track_uri"]: list(row["audio"].values())
        for row in expected.table("track_catalog")
        if row["audio"]
    }
    valid_tracks = {
        track
        for track, values in audio.items()
        if all(v is not None and 0 <= v <= 1 for v in values)
    }
    features_by_pid = {
        pid: [audio[track] for track in items & valid_tracks]
        for pid, items in expected.sets.items()
        if items & valid_tracks
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (pid, len(values)) for pid, values in features_by_pid.items()
    )
    if not rows:
        return
    vectors = np.array([np.mean(features_by_pid[row[0]], axis=0) for row in rows])
    segments = np.array([row[2] for row in rows])
    labels, label_indices = np.unique(segments, return_inverse=True)
    assert set(labels) <= set(range(12))
    distances = np.stack(
        [
            np.linalg.norm(vectors - vectors[segments == n].mean(axis=0), axis=1)
            for n in labels
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(rows)), label_indices]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances**2).sum() <= 0.5 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum() + 1e-18
    assert (distances.min(axis=1) < assigned_distances - 1e-12).sum() <= 2 + 0.03 * len(
        rows
    )

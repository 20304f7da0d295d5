"""Brute-force reference implementations of the queries, in plain Python for small datasets."""

import io
import json
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache, cached_property
from itertools import combinations, permutations
from statistics import fmean, median

import pyarrow.parquet as pq

from tests.support.hashing import bands, entries, sign


def as_set(tracks) -> frozenset:
    return frozenset(tracks or ()) - {None}


def share(numerator, denominator) -> float:
    return numerator / denominator if denominator else 0.0


def jaccard(left: frozenset, right: frozenset) -> float:
    overlap = len(left & right)
    return share(overlap, len(left) + len(right) - overlap)


def agreeing(left: tuple, right: tuple) -> int:
    return sum(a == b for a, b in zip(left, right))


def find_similar_pairs(sets: dict, threshold: float) -> dict[tuple, float]:
    scores = (
        ((a, b), jaccard(sets[a], sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return {pair: score for pair, score in scores if score >= threshold}


def count_pair_collisions(sets: dict, rows: int = 8, run: int = 0) -> Counter:
    buckets = defaultdict(list)
    for pid in sorted(sets):
        for band in bands(sets[pid], rows, run):
            buckets[band].append(pid)
    return Counter(
        pair for members in buckets.values() for pair in combinations(members, 2)
    )


def rank_neighbours(pairs: dict[tuple, float]) -> dict[int, list[tuple[int, float]]]:
    """Return each pid's (neighbour, score) pairs, sorted by descending score."""
    neighbours = defaultdict(list)
    for (a, b), score in pairs.items():
        neighbours[a].append((b, score))
        neighbours[b].append((a, score))
    return defaultdict(
        list, {pid: sort_by_score(hits) for pid, hits in neighbours.items()}
    )


def sort_by_score(hits) -> list[tuple]:
    return sorted(hits, key=lambda hit: (-hit[1], hit[0]))


def recommend_from_neighbours(sets: dict) -> dict[int, list[tuple[str, int, int]]]:
    """Return the top 10 new tracks for each pid as (track, score, neighbour count) tuples."""
    recommendations = {}
    for pid, neighbours in rank_neighbours(find_similar_pairs(sets, 0.3)).items():
        scores, counts = Counter(), Counter()
        for neighbour, _ in neighbours:
            weight = (
                1000
                * len(sets[pid] & sets[neighbour])
                // len(sets[pid] | sets[neighbour])
            )
            scores.update(dict.fromkeys(sets[neighbour] - sets[pid], weight))
            counts.update(sets[neighbour] - sets[pid])
        recommendations[pid] = [
            (track, score, counts[track])
            for track, score in sort_by_score(scores.items())[:10]
        ]
    return recommendations


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        members for node, members in component_by_node.items() if node == min(members)
    ]


def compute_metrics(predicted: set, truth: set) -> tuple:
    precision = share(len(predicted & truth), len(predicted))
    recall = share(len(predicted & truth), len(truth))
    f1 = share(2 * precision * recall, precision + recall)
    return (
        len(predicted & truth),
        len(predicted - truth),
        len(truth - predicted),
        precision,
        recall,
        f1,
    )


def parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def is_id(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def _is_nullable_list_of(element_type, value) -> bool:
    return (
        value is None
        or isinstance(value, list)
        and all(isinstance(element, element_type) for element in value)
    )


def parse_slice(body: str | None) -> list[tuple] | None:
    """Parse a slice into (pid, tracks) records, or return None if it is invalid."""
    document = parse_json(body)
    if not isinstance(document, dict) or not _is_nullable_list_of(
        dict, document.get("playlists")
    ):
        return None
    records = []
    for playlist in document.get("playlists") or []:
        pid, tracks = playlist.get("pid"), playlist.get("tracks")
        if not (pid is None or is_id(pid)) or not _is_nullable_list_of(dict, tracks):
            return None
        records.append((pid, tracks and [track.get("track_uri") for track in tracks]))
    return (
        records
        if all(_is_nullable_list_of(str | None, tracks) for _, tracks in records)
        else None
    )


def is_slice(name: str) -> bool:
    return "mpd.slice" in name and name.endswith(".json")


def parse_archive_slices(content: bytes) -> dict[str, list[tuple] | None]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return {}
    slices = {}
    for name in sorted(filter(is_slice, archive.namelist())):
        try:
            slices[name] = parse_slice(archive.read(name).decode())
        except (zipfile.BadZipFile, UnicodeDecodeError):
            slices[name] = None
    return slices


def get_line_error(line: str) -> str | None:
    record = parse_json(line)
    if not line.strip(" \t"):
        return "blank"
    if not isinstance(record, dict):
        return "malformed"
    if not is_id(record.get("pid")):
        return "bad_pid"
    return (
        None if _is_nullable_list_of(str | None, record.get("tracks")) else "bad_tracks"
    )


@cache
def expected_for(data_dir: str) -> "Expected":
    return Expected(data_dir)


class Expected:
    """Expected query results. Each query has a method of the same name that returns its rows."""

    def __init__(self, data_dir: str):
        self.table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self.lists = {
            row["pid"]: row["tracks"] or [] for row in self.table("playlists")
        }
        self.sets = {pid: as_set(tracks) for pid, tracks in self.lists.items()}
        self.eligible = {
            pid: items for pid, items in self.sets.items() if len(self.lists[pid]) >= 20
        }
        self.stored = [tuple(row.values()) for row in self.table("lsh_buckets")]

    @cached_property
    def loose_pairs(self) -> dict[tuple, float]:
        return find_similar_pairs(self.eligible, 0.3)

    @cached_property
    def true_pairs(self) -> dict[tuple, float]:
        return {pair: score for pair, score in self.loose_pairs.items() if score >= 0.5}

    @cached_property
    def candidates(self) -> Counter:
        return count_pair_collisions(self.eligible)

    @cached_property
    def found_pairs(self) -> dict[tuple, float]:
        scores = (
            ((a, b), jaccard(self.sets[a], self.sets[b])) for a, b in self.candidates
        )
        return {pair: score for pair, score in scores if score >= 0.5}

    def _pair_lines(self):
        for row in self.table("pair_lines"):
            fields = [
                f
                for f in row["line"].split(",")[:2]
                if re.fullmatch(r'[+-]?[0-9]+|"[+-]?[0-9]+"', f)
            ]
            ids = sorted(int(field.strip('"')) for field in fields)
            if len(ids) == 2 and all(map(is_id, ids)):
                yield row["file_name"], tuple(ids)

    @cached_property
    def saved_pairs(self) -> set[tuple]:
        return {
            pair for name, pair in self._pair_lines() if name.startswith("pairs_0.5/")
        }

    def latest_by(self, as_of: date) -> dict[int, dict]:
        sorted_updates = sorted(
            self.table("playlist_updates"),
            key=lambda row: (row["modified_at"], row["update_id"]),
        )
        return {
            row["pid"]: row
            for row in sorted_updates
            if row["received_at"].date() <= as_of
        }

    @cached_property
    def latest(self) -> dict[int, dict]:
        return self.latest_by(date.max)

    def eligible_on(self, as_of: date) -> dict[int, frozenset]:
        lists = self.lists | {
            pid: [] if u["deleted"] else u["tracks"] or []
            for pid, u in self.latest_by(as_of).items()
        }
        return {
            pid: as_set(tracks) for pid, tracks in lists.items() if len(tracks) >= 20
        }

    @cached_property
    def slices(self) -> dict[str, list[tuple] | None]:
        bodies = {row["file_name"]: row["body"] for row in self.table("slice_files")}
        return {
            name: parse_slice(bodies[name]) for name in sorted(filter(is_slice, bodies))
        }

    @cached_property
    def holdout(self) -> tuple[dict, dict]:
        """Train/test split holding out the last 5 distinct tracks of each playlist that has at least 20."""
        deduped = {
            pid: [t for t in dict.fromkeys(tracks) if t is not None]
            for pid, tracks in self.lists.items()
        }
        eligible = {pid: tracks for pid, tracks in deduped.items() if len(tracks) >= 20}
        return {pid: frozenset(t[:-5]) for pid, t in eligible.items()}, {
            pid: set(t[-5:]) for pid, t in eligible.items()
        }

    @cached_property
    def _buckets(self) -> dict[tuple, set]:
        buckets = defaultdict(set)
        for pid, items in self.sets.items():
            for band in bands(items):
                buckets[band].add(pid)
        return buckets

    def colliding_with(self, items: frozenset, exclude_pid: int | None) -> set[int]:
        return {pid for band in bands(items) for pid in self._buckets[band]} - {
            exclude_pid
        }

    def hits(
        self, items: frozenset, exclude_pid: int | None
    ) -> list[tuple[int, float]]:
        scored = (
            (pid, jaccard(items, self.sets[pid]))
            for pid in self.colliding_with(items, exclude_pid)
        )
        return sort_by_score(hit for hit in scored if hit[1] >= 0.5)

    def _request_hits(self, request: dict) -> list[tuple[int, float]]:
        pid = request["pid"]
        return self.hits(
            as_set(request["tracks"] if pid is None else self.sets.get(pid)), pid
        )

    def _ranked(self, by_pid: bool):
        for request in self.table("search_requests"):
            if (request["pid"] is not None) == by_pid:
                yield from (
                    (request["request_id"], *hit, n)
                    for n, hit in enumerate(self._request_hits(request), 1)
                )

    def extract_archives(self):
        for row in self.table("slice_archives"):
            for name, records in parse_archive_slices(row["content"]).items():
                yield from (
                    (row["archive_name"], name, *record) for record in records or []
                )

    def extract_resume(self):
        for row in self.table("slice_archives"):
            for position, (name, records) in enumerate(
                parse_archive_slices(row["content"]).items()
            ):
                status = (
                    "rejected"
                    if records is None
                    else "skipped" if position < 20 else "written"
                )
                yield row["archive_name"], name, status, len(records or [])

    def slices_flatten(self):
        return [
            (name, n, *record)
            for name, records in self.slices.items()
            for n, record in enumerate(records or [])
        ]

    def stream_slice_ingest(self):
        for name, records in self.slices.items():
            lengths = [len(tracks or []) for _, tracks in records or []]
            yield name, "rejected" if records is None else "loaded", len(lengths), sum(
                lengths
            )

    def slices_to_report(self):
        lists = {
            pid: tracks or []
            for records in self.slices.values()
            for pid, tracks in records or []
        }
        lists.pop(None, None)
        sets = {
            pid: as_set(tracks) for pid, tracks in lists.items() if len(tracks) >= 20
        }
        truth = find_similar_pairs(sets, 0.5)
        true_positives = truth.keys() & count_pair_collisions(sets).keys()
        index_rows = 16 * sum(bool(as_set(tracks)) for tracks in lists.values())
        return [
            (
                len(lists),
                index_rows,
                len(truth),
                len(true_positives),
                share(len(true_positives), len(truth)),
            )
        ]

    def corpus_load(self):
        loaded = {}
        for name, line_no, line in sorted(
            tuple(row.values()) for row in self.table("corpus_lines")
        ):
            if get_line_error(line) is None:
                record = json.loads(line)
                loaded[record["pid"]] = (
                    record["pid"],
                    record.get("tracks"),
                    name,
                    line_no,
                )
        return loaded.values()

    def corpus_load_report(self):
        loaded = {row[2:] for row in self.corpus_load()}
        file_counts = defaultdict(Counter)
        for name, line_no, line in (row.values() for row in self.table("corpus_lines")):
            file_counts[name][
                get_line_error(line)
                or ("loaded" if (name, line_no) in loaded else "superseded")
            ] += 1
        statuses = (
            "blank",
            "malformed",
            "bad_pid",
            "bad_tracks",
            "superseded",
            "loaded",
        )
        return [
            (name, counts.total(), *(counts[s] for s in statuses))
            for name, counts in file_counts.items()
        ]

    def minhash_signatures(self):
        return [(pid, list(sign(items))) for pid, items in self.sets.items() if items]

    def index_build(self, rows: int = 8):
        return [
            entry
            for pid, items in self.sets.items()
            for entry in entries(pid, items, rows)
        ]

    def index_reband(self):
        return self.index_build(rows=4)

    def index_append(self):
        return [
            (*entry, count)
            for entry, count in Counter(self.stored + self.index_build()).items()
        ]

    def index_resume_build(self):
        existing_keys = {(band, pid) for band, _, pid in self.stored}
        return [
            (band, bucket, pid)
            for band, bucket, pid in self.index_build()
            if (band, pid) not in existing_keys
        ]

    def stream_index_upkeep(self):
        upserts = [update for update in self.latest.values() if not update["deleted"]]
        return [
            entry
            for update in upserts
            for entry in entries(update["pid"], as_set(update["tracks"]))
        ]

    def index_upsert(self):
        unchanged = [entry for entry in self.stored if entry[2] not in self.latest]
        return [
            (*entry, count)
            for entry, count in Counter(unchanged + self.stream_index_upkeep()).items()
        ]

    def index_audit(self):
        stored = defaultdict(list)
        for entry in self.stored:
            stored[entry[2]].append(entry)
        for pid in stored.keys() | self.sets.keys():
            expected = set(entries(pid, as_set(self.sets.get(pid))))
            actual = set(stored[pid])
            duplicates = len(stored[pid]) - len(actual)
            yield pid, pid in self.sets, len(expected & actual), len(
                expected - actual
            ), len(actual - expected), duplicates

    def search_lsh(self):
        return self._ranked(by_pid=True)

    def search_by_tracks(self):
        return self._ranked(by_pid=False)

    def _stored_candidates(self, pids) -> Counter:
        buckets = defaultdict(set)
        for band, bucket, pid in self.stored:
            buckets[band, bucket].add(pid)
        probes = (entry for pid in pids for entry in entries(pid, self.sets[pid]))
        return Counter(
            (pid, candidate)
            for band, bucket, pid in probes
            for candidate in buckets[band, bucket] - {pid}
        )

    def search_candidates(self):
        targets = {
            request["pid"] for request in self.table("search_requests")
        } & self.sets.keys()
        return [
            (*pair, count) for pair, count in self._stored_candidates(targets).items()
        ]

    def pairs_via_stored_index(self):
        candidates = self._stored_candidates(self.eligible)
        return [
            (a, b, score)
            for (a, b), score in self.true_pairs.items()
            if (a, b) in candidates or (b, a) in candidates
        ]

    def search_report(self):
        request_counts = Counter(
            row["pid"]
            for row in self.table("search_requests")
            if row["pid"] is not None
        )
        for pid, num_requests in request_counts.items():
            items = as_set(self.sets.get(pid))
            candidates = self.colliding_with(items, pid)
            similar = {
                other
                for other in self.sets
                if other != pid and jaccard(items, self.sets[other]) >= 0.5
            }
            status = (
                "unknown"
                if pid not in self.sets
                else "ok" if candidates else "no_candidates"
            )
            yield pid, num_requests, status, len(candidates), len(
                similar & candidates
            ), len(similar - candidates)

    def stream_search(self):
        for request in self.table("search_requests"):
            hits = self._request_hits(request)
            status = (
                "ok"
                if request["pid"] is None or request["pid"] in self.sets
                else "unknown"
            )
            yield request["request_id"], status, len(hits), *(
                hits[0] if hits else (None, None)
            )

    def stream_match_alerts(self):
        for update in {
            row["update_id"]: row for row in self.table("playlist_updates")
        }.values():
            if not update["deleted"] and len(update["tracks"] or []) >= 20:
                hits = self.hits(as_set(update["tracks"]), update["pid"])
                yield from (
                    (update["update_id"], update["pid"], *hit)
                    for hit in hits
                    if hit[0] in self.eligible
                )

    def minhash_estimate(self):
        for row in self.table("pair_reviews"):
            tracks_a = self.sets.get(row["pid_a"])
            tracks_b = self.sets.get(row["pid_b"])
            if tracks_a and tracks_b:
                num_matches = agreeing(sign(tracks_a), sign(tracks_b))
                yield row["review_id"], num_matches, num_matches / 128, jaccard(
                    tracks_a, tracks_b
                )

    def pairs_candidates(self):
        return [(*pair, count) for pair, count in self.candidates.items()]

    def pairs_lsh(self):
        return [(*pair, score) for pair, score in self.found_pairs.items()]

    stream_pairs = pairs_lsh

    def evaluate_lsh(self):
        return [
            (
                0.5,
                16,
                8,
                (1 / 16) ** (1 / 8),
                *compute_metrics(set(self.found_pairs), set(self.true_pairs)),
            )
        ]

    def evaluate_saved_truth(self):
        return [compute_metrics(set(self.found_pairs), self.saved_pairs)]

    def eval_pair_outcomes(self):
        for pair in self.found_pairs.keys() | self.saved_pairs:
            yield *pair, (
                "fn"
                if pair not in self.found_pairs
                else "tp" if pair in self.saved_pairs else "fp"
            )

    def eval_missed_pairs(self):
        for (a, b), score in self.true_pairs.items():
            if (a, b) not in self.candidates:
                yield a, b, score, agreeing(sign(self.sets[a]), sign(self.sets[b]))

    def eval_recall_by_score(self):
        bins = defaultdict(list)
        for a, b in self.loose_pairs:
            bins[
                10
                * len(self.sets[a] & self.sets[b])
                // len(self.sets[a] | self.sets[b])
            ].append((a, b))
        for score_bin, pairs in bins.items():
            num_candidates = sum(pair in self.candidates for pair in pairs)
            expected_recall = fmean(
                1 - (1 - self.loose_pairs[pair] ** 8) ** 16 for pair in pairs
            )
            yield score_bin, len(pairs), num_candidates, num_candidates / len(
                pairs
            ), expected_recall

    def eval_threshold_sweep(self):
        for threshold in (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9):
            truth = {
                pair for pair, score in self.loose_pairs.items() if score >= threshold
            }
            tp, _, fn, _, recall, f1 = compute_metrics(
                truth & self.candidates.keys(), truth
            )
            yield threshold, tp, fn, recall, f1

    def _banding_counts(self, rows: int, run: int) -> tuple[int, int, int]:
        candidates = count_pair_collisions(self.eligible, rows, run)
        tp = len(candidates.keys() & self.true_pairs.keys())
        return len(candidates), tp, len(self.true_pairs) - tp

    def eval_banding_sweep(self):
        for rows in (8, 4, 2):
            num_candidates, tp, fn = self._banding_counts(rows, 0)
            s_star = (rows / 128) ** (1 / rows)
            yield 128 // rows, rows, s_star, num_candidates, tp, fn, share(
                tp, num_candidates
            ), share(tp, tp + fn)

    def eval_repeated_runs(self):
        for run in range(5):
            num_candidates, tp, fn = self._banding_counts(8, run)
            yield run, num_candidates, tp, fn, share(tp, tp + fn)

    def eval_size_filter_effect(self):
        total = sum(
            jaccard(self.sets[a], self.sets[b]) >= 0.5
            for a, b in count_pair_collisions(self.sets)
        )
        tp = len(self.found_pairs)
        return [
            (0, len(self.sets), tp, total - tp, share(tp, total)),
            (20, len(self.eligible), tp, 0, share(tp, tp)),
        ]

    def minhash_error_by_length(self):
        sigs = {
            pid: sign(self.sets[pid]) + sign(self.sets[pid], 1)
            for pair in self.true_pairs
            for pid in pair
        }
        for n in (64, 128, 256):
            errors = [
                abs(agreeing(sigs[a][:n], sigs[b]) / n - score)
                for (a, b), score in self.true_pairs.items()
            ]
            if errors:
                yield n, len(errors), fmean(errors), max(errors), math.sqrt(
                    fmean(error**2 for error in errors)
                )
            else:
                yield n, 0, None, None, None

    def identical_playlists(self):
        groups = group_by_key(
            (items, pid) for pid, items in self.sets.items() if items
        ).values()
        return [
            (pid, min(group), len(group))
            for group in groups
            if len(group) > 1
            for pid in group
        ]

    def similar_clusters(self):
        return [
            (pid, min(group), len(group))
            for group in components(self.eligible, self.true_pairs)
            for pid in group
        ]

    def dedup_corpus(self):
        for group in components(self.sets, self.found_pairs):
            canonical_pid = min(group, key=lambda pid: (-len(self.sets[pid]), pid))
            yield from ((pid, canonical_pid, pid == canonical_pid) for pid in group)

    def cluster_cohesion(self):
        for group in components(self.eligible, self.true_pairs):
            sets = [self.sets[pid] for pid in group]
            if scores := [
                jaccard(left, right) for left, right in combinations(sets, 2)
            ]:
                track_counts = len(frozenset.union(*sets)), len(
                    frozenset.intersection(*sets)
                )
                yield min(group), len(group), sum(s >= 0.5 for s in scores), min(
                    scores
                ), fmean(scores), *track_counts

    def density_clusters(self):
        neighbours = rank_neighbours(self.true_pairs)
        core_pids = {pid for pid in self.eligible if len(neighbours[pid]) >= 4}
        groups = components(
            core_pids, (pair for pair in self.true_pairs if core_pids.issuperset(pair))
        )
        cluster_by_pid = {pid: min(group) for group in groups for pid in group}
        for pid in self.eligible:
            neighbour_clusters = [
                cluster_by_pid[other]
                for other, _ in neighbours[pid]
                if other in core_pids
            ]
            if pid in core_pids:
                yield pid, "core", cluster_by_pid[pid]
            else:
                yield (
                    (pid, "border", neighbour_clusters[0])
                    if neighbour_clusters
                    else (pid, "noise", None)
                )

    def recommend_tracks(self):
        recommendations = recommend_from_neighbours(self.eligible)
        return [
            (pid, rank, *rec)
            for pid in recommendations
            for rank, rec in enumerate(recommendations[pid], 1)
        ]

    def recommend_holdout_report(self):
        train, test = self.holdout
        predicted = {
            pid: {track for track, _, _ in recs}
            for pid, recs in recommend_from_neighbours(train).items()
        }
        num_served = sum(map(bool, predicted.values()))
        num_recs = sum(map(len, predicted.values()))
        hits = sum(len(predicted[pid] & test[pid]) for pid in predicted)
        return [
            (
                len(train),
                num_served,
                num_recs,
                hits,
                share(hits, num_recs),
                share(hits, 5 * len(train)),
            )
        ]

    def stream_corpus_upsert(self):
        for pid, row in self.latest.items():
            yield pid, row["update_id"], row["deleted"], row["modified_at"], (
                None if row["deleted"] else row["tracks"]
            )

    def stream_signatures(self):
        adds = defaultdict(list)
        for row in self.table("track_adds"):
            if row["track_uri"] is not None:
                adds[row["pid"]].append(row)
        for pid, rows in adds.items():
            last_added_at = max(
                (row["added_at"] for row in rows if row["added_at"]), default=None
            )
            yield pid, list(
                sign(frozenset(row["track_uri"] for row in rows))
            ), last_added_at

    def stream_quality_monitor(self):
        deliveries_by_day = defaultdict(list)
        for row in self.table("playlist_updates"):
            deliveries_by_day[row["modified_at"].date()].append(row)
        for day, deliveries in deliveries_by_day.items():
            updates = {row["update_id"]: row for row in deliveries}.values()
            lists = [row["tracks"] or [] for row in updates if not row["deleted"]]
            yield (
                day,
                len(deliveries),
                len(updates),
                sum(
                    row["received_at"] - row["modified_at"] > timedelta(hours=1)
                    for row in updates
                ),
                len(updates) - len(lists),
                sum(not tracks for tracks in lists),
                sum(0 < len(tracks) < 20 for tracks in lists),
                sum(None in tracks for tracks in lists),
            )

    def pairs_csv_load(self):
        return {(name.split("/")[0], *pair) for name, pair in self._pair_lines()}

    def playlists_from_adds(self):
        adds = {
            tuple(row.values())
            for row in self.table("track_adds")
            if row["track_uri"] is not None
        }
        ordered = sorted(
            (added_at is None, added_at or 0, track, pid)
            for pid, track, added_at in adds
        )
        return [
            (pid, tracks, len(tracks))
            for pid, tracks in group_by_key((add[3], add[2]) for add in ordered).items()
        ]

    def playlists_min_size(self):
        return [
            (pid, len(self.lists[pid]), len(items))
            for pid, items in self.eligible.items()
        ]

    def playlist_lookup(self):
        lookup = {
            row["pid"]: (True, row["name"], row["tracks"])
            for row in self.table("playlists")
        }
        requests = (
            (row["request_id"], row["pid"])
            for row in self.table("search_requests")
            if row["pid"] is not None
        )
        return [
            (request_id, pid, *lookup.get(pid, (False, None, None)))
            for request_id, pid in requests
        ]

    def corpus_profile(self):
        lengths = [len(tracks) for tracks in self.lists.values()]
        length_stats = (
            (fmean(lengths), float(median(lengths)), max(lengths))
            if lengths
            else (None,) * 3
        )
        return [(len(lengths), len(self.eligible), *length_stats)]

    @cached_property
    def catalog(self) -> dict[str, dict]:
        return {row["track_uri"]: row for row in self.table("track_catalog")}

    def _listed(self, pid: int, column: str) -> list:
        values = (
            self.catalog[track][column]
            for track in self.sets[pid]
            if track in self.catalog
        )
        return [value for value in values if value is not None]

    def _audio(self, pid: int) -> list[list[float]]:
        vectors = (list(audio.values()) for audio in self._listed(pid, "audio"))
        return [
            vector
            for vector in vectors
            if all(value is not None and 0 <= value <= 1 for value in vector)
        ]

    def catalog_coverage(self):
        for pid, items in self.sets.items():
            matched = (
                self._listed(pid, "track_uri"),
                self._listed(pid, "artist_uri"),
                self._audio(pid),
            )
            yield pid, len(items), *map(len, matched)

    def hybrid_pair_scores(self):
        for pair, score in self.loose_pairs.items():
            artist_sim = jaccard(
                *(frozenset(self._listed(pid, "artist_uri")) for pid in pair)
            )
            centroids = [
                [fmean(feature) for feature in zip(*self._audio(pid))] for pid in pair
            ]
            audio_sim = 1 - math.dist(*centroids) / 2 if all(centroids) else None
            yield *pair, score, artist_sim, audio_sim, fmean(
                s for s in (score, artist_sim, audio_sim) if s is not None
            )

    def pairs_by_recording(self):
        ids = {
            track: row["recording_id"]
            for track, row in self.catalog.items()
            if row["recording_id"] is not None
        }
        recordings = {
            pid: frozenset(ids.get(track, track) for track in items)
            for pid, items in self.eligible.items()
        }
        for (a, b), score in find_similar_pairs(recordings, 0.5).items():
            yield a, b, score, jaccard(self.sets[a], self.sets[b])

    def corpus_merge_updates(self):
        unchanged = [
            row | {"update_id": None}
            for row in self.table("playlists")
            if row["pid"] not in self.latest
        ]
        merged = unchanged + [
            update for update in self.latest.values() if not update["deleted"]
        ]
        return [
            (row["pid"], row["name"], row["tracks"], row["update_id"]) for row in merged
        ]

    @cached_property
    def _stored_buckets(self) -> dict[tuple, Counter]:
        return {
            bucket: Counter(pids)
            for bucket, pids in group_by_key(
                (row[:2], row[2]) for row in self.stored
            ).items()
        }

    def index_compact(self):
        return set(self.stored)

    def index_database_load(self):
        for band, rows in group_by_key(
            (row[0], row[1:]) for row in self.stored
        ).items():
            buckets, pids = zip(*rows)
            yield band, len(rows), len(set(buckets)), len(set(pids)), min(pids), max(
                pids
            )

    def index_summary(self):
        pids = {pid for _, _, pid in self.stored}
        return [
            (
                len(self.stored),
                len(set(self.stored)),
                len(pids),
                len(self._stored_buckets),
            )
        ]

    def index_preview(self):
        return [
            (position, *row) for position, row in enumerate(sorted(self.stored)[:5], 1)
        ]

    def index_entries_per_playlist(self):
        counts = Counter(pid for _, _, pid in self.stored)
        return [
            (rank, *row)
            for rank, row in enumerate(sort_by_score(counts.items())[:20], 1)
        ]

    def index_entry_histogram(self):
        return Counter(Counter(pid for _, _, pid in self.stored).values()).items()

    def index_unique_buckets(self):
        buckets_by_pid = group_by_key((pid, bucket) for _, bucket, pid in self.stored)
        rows = sort_by_score(
            (pid, len(set(buckets)), len(buckets))
            for pid, buckets in buckets_by_pid.items()
        )
        return [(rank, *row) for rank, row in enumerate(rows[:20], 1)]

    def index_hot_buckets(self):
        sizes = sort_by_score(
            (bucket, pids.total())
            for bucket, pids in self._stored_buckets.items()
            if pids.total() > 1
        )
        return [
            (rank, *bucket, size) for rank, (bucket, size) in enumerate(sizes[:20], 1)
        ]

    def index_shared_buckets(self):
        collisions = Counter()
        for pids in self._stored_buckets.values():
            collisions.update(
                {(a, b): pids[a] * pids[b] for a, b in combinations(sorted(pids), 2)}
            )
        return [
            (rank, *pair, count)
            for rank, (pair, count) in enumerate(
                sort_by_score(collisions.items())[:50], 1
            )
        ]

    def index_isolated_playlists(self):
        colliding_pids = {
            pid
            for pids in self._stored_buckets.values()
            if len(pids) > 1
            for pid in pids
        }
        return {(pid,) for _, _, pid in self.stored if pid not in colliding_pids}

    def index_band_load(self):
        for band, sizes in group_by_key(
            (band, len(pids)) for (band, _), pids in self._stored_buckets.items()
        ).items():
            yield band, len(sizes), sum(size > 1 for size in sizes), max(sizes), sum(
                math.comb(n, 2) for n in sizes
            )

    def _scores_with(
        self, items: frozenset, exclude_pid: int | None
    ) -> list[tuple[int, float]]:
        return sort_by_score(
            (pid, jaccard(items, other))
            for pid, other in self.sets.items()
            if pid != exclude_pid
        )

    def search_exact(self):
        for request in self.table("search_requests"):
            scores = self._scores_with(
                as_set(self.sets.get(request["pid"])), request["pid"]
            )
            yield from (
                (request["request_id"], *hit, rank)
                for rank, hit in enumerate(scores, 1)
                if hit[1] > 0.5
            )

    def search_topk(self):
        for pid in {
            request["pid"] for request in self.table("search_requests")
        } & self.sets.keys():
            yield from (
                (pid, rank, *hit)
                for rank, hit in enumerate(
                    self._scores_with(self.sets[pid], pid)[:10], 1
                )
            )

    def match_new_playlists(self):
        for pid, update in self.latest.items():
            if pid not in self.sets and not update["deleted"]:
                matches = [
                    hit
                    for hit in self._scores_with(as_set(update["tracks"]), pid)
                    if hit[1] >= 0.5
                ]
                yield pid, len(matches), *(matches[0] if matches else (None, None))

    def jaccard_scores(self):
        for row in self.table("pair_reviews"):
            a = self.sets.get(row["pid_a"])
            b = self.sets.get(row["pid_b"])
            yield row["review_id"], *(
                (None,) * 3
                if None in (a, b)
                else (len(a & b), len(a | b), jaccard(a, b))
            )

    def ground_truth_pairs(self):
        return [(*pair, score) for pair, score in self.true_pairs.items()]

    def pairs_refresh(self):
        new_pairs = find_similar_pairs(self.eligible_on(date.max), 0.5)
        for pair in self.true_pairs | new_pairs:
            old = self.true_pairs.get(pair)
            new = new_pairs.get(pair)
            if old != new:
                yield *pair, (
                    "added" if old is None else "removed" if new is None else "rescored"
                ), old, new

    def contained_playlists(self):
        eligible = [
            (pid, items) for pid, items in self.sets.items() if len(items) >= 20
        ]
        for (pid, inner), (container_pid, outer) in permutations(eligible, 2):
            if len(inner) < len(outer) and 10 * (
                overlap := len(inner & outer)
            ) >= 9 * len(inner):
                yield pid, container_pid, overlap, overlap / len(inner), jaccard(
                    inner, outer
                )

    def pairs_from_adds(self):
        sets = {
            pid: frozenset(tracks)
            for pid, tracks, num_tracks in self.playlists_from_adds()
            if num_tracks >= 20
        }
        return [
            (a, b, len(sets[a] & sets[b]), score)
            for (a, b), score in find_similar_pairs(sets, 0.5).items()
        ]

    def similar_tracks(self):
        pids_by_track = group_by_key(
            (track, pid) for pid, items in self.sets.items() for track in items
        )
        sets = {
            track: frozenset(pids)
            for track, pids in pids_by_track.items()
            if len(pids) >= 20
        }
        return [
            (a, b, len(sets[a] & sets[b]), score)
            for (a, b), score in find_similar_pairs(sets, 0.3).items()
        ]

    def basket_pairs(self):
        parts = group_by_key(
            (row["l_orderkey"], row["l_partkey"]) for row in self.table("lineitem")
        )
        return [
            (*pair, score)
            for pair, score in find_similar_pairs(
                {k: as_set(v) for k, v in parts.items()}, 0.5
            ).items()
        ]

    def pair_score_histogram(self):
        bins = Counter(
            10 * len(a & b) // max(len(a | b), 1)
            for a, b in combinations(self.eligible.values(), 2)
        )
        bins[0] += bins.pop(1, 0) + bins.pop(2, 0)
        return [
            (i, bins[i], sum(bins[j] for j in range(i, 11))) for i in (0, *range(3, 11))
        ]

    def banding_choice(self):
        recalls = {}
        for num_bands in (1, 2, 4, 8, 16, 32, 64, 128):
            probabilities = [
                1 - (1 - score ** (128 // num_bands)) ** num_bands
                for score in self.true_pairs.values()
            ]
            recalls[num_bands] = round(share(sum(probabilities), len(probabilities)), 9)
        selected = next(
            (num_bands for num_bands, recall in recalls.items() if recall >= 0.9), None
        )
        return [
            (n, 128 // n, (1 / n) ** (n / 128), recall, n == selected)
            for n, recall in recalls.items()
        ]

    def database_build_evaluate(self):
        stored_pairs = self._stored_candidates(self.eligible)
        candidates = {
            (min(a, b), max(a, b)) for a, b in stored_pairs if self.eligible.get(b)
        } | self.candidates.keys()
        tp, _, fn, _, recall, _ = compute_metrics(candidates, set(self.true_pairs))
        return [
            (
                len(self.stored) + len(self.index_build()),
                len(candidates),
                tp,
                fn,
                recall,
            )
        ]

    def recall_over_time(self):
        for day in {
            row["received_at"].date() for row in self.table("playlist_updates")
        }:
            sets = self.eligible_on(day)
            hits = [
                ordered
                for pair in find_similar_pairs(sets, 0.5)
                for ordered in permutations(pair)
            ]
            tp_counts = [
                sum(
                    not set(bands(sets[target])).isdisjoint(
                        bands(as_set(indexed.get(hit)))
                    )
                    for target, hit in hits
                )
                for indexed in (sets, self.sets)
            ]
            yield day, len(sets), len(hits), *tp_counts, *(
                share(count, len(hits)) for count in tp_counts
            )

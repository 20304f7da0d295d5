"""A small edge-case dataset. All of it, including the corrupt files, is synthetic test data."""

import io
import json
import random
import warnings
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.hashing import entries

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
LIST = pa.list_(pa.string())
AUDIO_FEATURES = ("energy", "valence", "danceability", "acousticness")
COLUMNS = {
    "playlists": {"pid": ID, "name": TEXT, "tracks": LIST},
    "playlist_updates": {
        "update_id": ID,
        "pid": ID,
        "deleted": pa.bool_(),
        "name": TEXT,
        "tracks": LIST,
        "modified_at": TIME,
        "received_at": TIME,
    },
    "track_adds": {"pid": ID, "track_uri": TEXT, "added_at": TIME},
    "track_catalog": {
        "track_uri": TEXT,
        "artist_uri": TEXT,
        "recording_id": ID,
        "audio": pa.struct([(name, pa.float64()) for name in AUDIO_FEATURES]),
    },
    "search_requests": {
        "request_id": ID,
        "pid": ID,
        "tracks": LIST,
        "requested_at": TIME,
    },
    "pair_reviews": {
        "review_id": ID,
        "pid_a": ID,
        "pid_b": ID,
        "is_duplicate": pa.bool_(),
    },
    "lsh_buckets": {"band_id": pa.int32(), "bucket_hash": TEXT, "pid": ID},
    "slice_files": {"file_name": TEXT, "body": TEXT},
    "slice_archives": {"archive_name": TEXT, "content": pa.binary()},
    "corpus_lines": {"file_name": TEXT, "line_no": ID, "line": TEXT},
    "pair_lines": {"file_name": TEXT, "line_no": ID, "line": TEXT},
    "documents": {"doc_id": ID, "text": TEXT},
    "lineitem": {"l_orderkey": ID, "l_partkey": ID},
}

MIDNIGHT = datetime(2024, 3, 2, tzinfo=UTC)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "\U0001f3b5",
    'q"\\,',
    "two\nlines",
    "\0",
    "x" * 999,
]
SMALLEST, LARGEST = -(2**63), 2**63 - 1


def make_track_range(prefix: str, start: int, stop: int) -> list[str]:
    return [f"{prefix}:{i}" for i in range(start, stop)]


def _replace_random_tracks(rng: random.Random, tracks: list, num_changes: int) -> list:
    return rng.sample(tracks, max(len(tracks) - num_changes, 0)) + [
        f"new:{rng.randrange(60)}" for _ in range(num_changes)
    ]


def _make_playlists(rng: random.Random) -> dict[int, list | None]:
    duplicate_tracks = make_track_range("copy", 0, 22)
    cluster_tracks = make_track_range("family", 0, 30)
    track_lists = [
        None,
        [],
        [None],
        [None] * 20,
        [None] * 25,
        ["solo"] * 20,
        ["solo"] * 21,
        ["solo"],
        ["hit"],
        ["hit", "a"],
    ]
    track_lists += [
        EDGE_CASE_STRINGS * 2,
        EDGE_CASE_STRINGS[1:] * 2 + [None],
        ["hit", "hit2"],
        ["hit2", "hit", "hit3"],
        ["lonely"],
    ]
    track_lists += [
        rng.sample(duplicate_tracks, 22) + duplicate_tracks[:extra]
        for extra in range(9)
    ] + [duplicate_tracks[:19], duplicate_tracks[:20]]
    track_lists += [
        _replace_random_tracks(rng, cluster_tracks, rng.randrange(1, 8))
        for _ in range(24)
    ]
    track_lists += [
        make_track_range("chain", start, start + 24) for start in range(0, 100, 4)
    ]
    # Pairs with Jaccard similarity of exactly 1/2 and exactly 3/10.
    track_lists += [
        make_track_range("half", 0, 30),
        make_track_range("half", 10, 40),
        make_track_range("third", 0, 26),
        make_track_range("third", 14, 40),
    ]
    for _ in range(45):
        popular_tracks = [
            track for track in ("hit", "hit2", "hit3") if rng.random() < 0.7
        ]
        track_lists.append(
            rng.sample(
                make_track_range(f"genre{rng.randrange(3)}", 0, 60),
                rng.randrange(2, 40),
            )
            + popular_tracks
        )
    pids = [SMALLEST, LARGEST, *rng.sample(range(-20, 400), len(track_lists) - 2)]
    rng.shuffle(pids)
    return dict(zip(pids, track_lists))


def _make_updates(rng: random.Random, playlists: dict) -> list[tuple]:
    rows = []
    for update_id in range(90):
        pid = rng.choice([rng.choice(list(playlists)), rng.randrange(1000, 1020), 1000])
        base_tracks = rng.choice(list(playlists.values()))
        tracks = base_tracks and _replace_random_tracks(
            rng, base_tracks, rng.choice([0, 0, 1, 3])
        )
        modified_at = MIDNIGHT + timedelta(
            hours=12 * rng.randrange(-2, 3), microseconds=rng.choice([0, -1])
        )
        delay = timedelta(hours=rng.choice([0, 1, 70]), microseconds=rng.choice([0, 1]))
        rows.append(
            (
                update_id,
                pid,
                rng.random() < 0.2,
                rng.choice(["mix", None]),
                tracks,
                modified_at,
                modified_at + delay,
            )
        )
    return rows + rng.choices(rows, k=25)


def _make_slice_json(*playlists: tuple) -> str:
    records = [
        {
            "tracks": tracks and [{"pos": 0, "track_uri": track} for track in tracks],
            "pid": pid,
        }
        for pid, tracks in playlists
    ]
    return json.dumps(
        {"info": {"pid": "x"}, "playlists": records}, indent=len(playlists) % 2 or None
    )


def _make_slices(playlists: dict) -> dict[str, str]:
    records = list(playlists.items())
    bodies = [
        _make_slice_json(*records[:41]),
        _make_slice_json(
            *records[30:60],
            (None, ["a"]),
            (records[20][0], None),
            (records[20][0], records[21][1]),
        ),
        _make_slice_json((5, ["a"]), (5, ["a"])),
        "{}",
        '{"playlists": null}',
        ' {"playlists": []}\r\n',
        '{"playlists": [{}, {"pid": 1, "tracks": [{}, {"track_uri": null}]}], "_seal": "x", "_misfit": 1}',
        "",
        "null",
        "[]",
        '[{"playlists": []}]',
        '{"playlists": [{"pid": 1}',
        '{"playlists": []} trailing',
        '{"playlists": []}{"playlists": []}',
        '{"playlists": []},{"playlists": []}',
        '{"playlists": []}]}',
        "{'playlists': []}",
        '{"playlists": {}}',
        '{"playlists": ""}',
        '{"playlists": [7]}',
        '{"playlists": [null]}',
        '{"playlists": [[]]}',
        '{"playlists": [{"pid": "1"}]}',
        '{"playlists": [{"pid": 1.0}]}',
        '{"playlists": [{"pid": true}]}',
        '{"playlists": [{"pid": 2}, {"pid": 9223372036854775808}]}',
        '{"playlists": [{"pid": 1, "tracks": "a"}]}',
        '{"playlists": [{"pid": 1, "tracks": ["a"]}]}',
        '{"playlists": [{"pid": 1, "tracks": [null]}]}',
        '{"playlists": [{"pid": 1, "tracks": [{"track_uri": 7}]}]}',
        '{"playlists": [{"pid": 1, "tracks": [{"track_uri": {"a": 1}}]}]}',
    ]
    bodies_by_name = {f"data/mpd.slice.{i}.json": body for i, body in enumerate(bodies)}
    slice_names = [
        "_mpd.slice.json",
        "../.a b+c%20*[x]{y}:é=/mpd.slice.json",
        "mpd.slice.json.json",
    ]
    slice_names += [
        f"{'音' * 150}/mpd.slice.json",
        "mpd.slice.json".rjust(200, "x"),
        "mpd.slice~/~.json",
    ]
    other_names = [
        "stats.json",
        "mpd.slice.txt",
        "mpd.slice.JSON",
        "MPD.slice.json",
        "mpd.slice.json.gz",
    ]
    return bodies_by_name | {
        name: _make_slice_json((77, [name])) for name in slice_names + other_names
    }


def zipped(
    members: list[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, body in members:
            archive.writestr(name, body)
    return buffer.getvalue()


def _make_archives(slices: dict[str, str]) -> dict[str, bytes]:
    name = "data/mpd.slice.0.json"
    uncompressed_zip = zipped(
        [
            (name, _make_slice_json((1, ["intact"]))),
            ("mpd.slice.json", b'{"x": "\xff"}'),
        ],
        zipfile.ZIP_STORED,
    )
    return {
        "all.zip": zipped(list(slices.items())[::-1]),
        "_in/a b%.zip"
        * 30: zipped([(name, "{broken"), (name, _make_slice_json((1, ["last"])))]),
        "bad-checksum.zip": uncompressed_zip.replace(b"intact", b"broken"),
        "cut.zip": uncompressed_zip[:-30],
        "no-members.zip": zipped([]),
        "no-bytes.zip": b"",
    }


def _number_lines(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_corpus_lines() -> list[tuple]:
    pids = [
        "1",
        "-0",
        str(LARGEST),
        str(SMALLEST),
        str(LARGEST + 1),
        '"2"',
        "2.0",
        "2e0",
        "null",
        "true",
        "[2]",
        "02",
    ]
    track_lists = [
        "[]",
        "null",
        "[null]",
        json.dumps([*EDGE_CASE_STRINGS, None]),
        '"a"',
        '""',
        "[1]",
        '["a", {}]',
        '[["a"]]',
        "{}",
    ]
    malformed = [
        "",
        " \t ",
        " ",
        "null",
        "7",
        "[]",
        '[{"pid": 3}]',
        '{"pid": 3',
        '{"pid": 3} x',
        "{'pid': 3}",
    ]
    malformed += [
        '{"pid": 3}{"pid": 4}',
        '{"pid": 3},{"pid": 4}',
        '{"pid": 3, "x": NaN}',
    ]
    malformed += [
        '{"pid": 3, "tracks": [{"k": 1, "k": 2}]}',
        '{"pid": {"k": 1, "k": 2}}',
    ]
    malformed += ["{}", '{"PID": 3, "tracks": 1}']
    return _number_lines(
        {
            "b.ndjson": [f'{{"pid": {pid}, "tracks": ["b"]}}' for pid in pids]
            + ['{"pid": 1}', '{"pid": 100}'],
            "B.ndjson": [
                f'{{"tracks": {tracks}, "x": 1, "pid": {100 + n}}}'
                for n, tracks in enumerate(track_lists)
            ],
            "é.ndjson": [*malformed, '{"pid": 1, "tracks": 1}'],
        }
    )


def _pair_lines(rng: random.Random, playlists: dict) -> list[tuple]:
    edge_cases = [
        "pid_a,pid_b,jaccard",
        "",
        "4",
        "2,1,0.6",
        "1,2",
        '"3","4",x',
        "+5,-6,",
        "007,7,1",
        " 8,9",
        "8,9 ",
        "8;9",
    ]
    edge_cases += [
        "1.0,9",
        ",9",
        '"8,9',
        '"8",9"',
        '8,9,"open',
        "٨,9",
        f"{LARGEST},{SMALLEST}",
        f"1,{LARGEST + 1}",
    ]
    edge_cases += ["10,11\r", "x\n12,13", "0" * 30 + "14,15"]
    similar_pids = list(playlists)[15:50]
    return _number_lines(
        {
            "pairs_0.5/a.csv": edge_cases,
            "pairs_0.5/deep/b.csv": [
                "{},{},0.5".format(*rng.choices(similar_pids, k=2)) for _ in range(150)
            ],
            "pairs_0.3/a.csv": ["1,2,0.3"],
            "pairs_0.5": ["20,21"],
            "/rooted.csv": ["22,23"],
            "0.50/a.csv": ["24,25"],
        }
    )


def _make_index_rows(rng: random.Random, playlists: dict) -> list[tuple]:
    rows = []
    for pid in rng.sample(list(playlists), 70) + list(range(1000, 1015)):
        tracks = (
            playlists.get(pid)
            if rng.random() < 0.7
            else rng.choice(list(playlists.values()))
        )
        index_entries = sorted(entries(pid, frozenset(tracks or ()) - {None}))
        rows += (
            index_entries[: rng.choice([16, 16, 5])] * rng.choice([1, 1, 1, 2])
            + index_entries[: rng.choice([0, 0, 3])]
        )
    return rows + [(0, "f" * 32, 2000), (1, "f" * 32, 2001), (1, "f" * 32, 2001)]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    playlists = _make_playlists(rng)
    pids = list(playlists)
    slices = _make_slices(playlists)
    tracks = sorted(
        {
            track
            for track_list in playlists.values()
            for track in track_list or ()
            if track is not None
        }
    )
    timestamps = [
        None,
        MIDNIGHT,
        MIDNIGHT + timedelta(microseconds=1),
        MIDNIGHT - timedelta(days=9),
    ]
    track_adds = [
        (pid, track, rng.choice(timestamps))
        for pid in pids
        for track in playlists[pid] or ()
    ] + [(5000, "a", None)]
    feature_values = [None, float("nan"), -1.0, 0.0, 1.0] + [
        rng.random() for _ in range(50)
    ]
    nearby_pairs = [
        (pids[n], pids[n + rng.randrange(3)])
        for n in rng.choices(range(len(pids) - 2), k=120)
    ]
    reviewed_pairs = nearby_pairs + [(pids[0], pids[1]), (pids[20], 9999), (9998, 9999)]
    requests = [
        (pid, ["ignored"])
        for pid in pids[:20] + rng.sample(pids, 40) + [pids[16]] * 5 + [9999, 9999]
    ]
    requests += [
        (None, track_list)
        for track_list in (
            None,
            [],
            [None],
            ["unheard"],
            ["solo"],
            [*playlists[pids[16]], "unheard"],
        )
    ]
    requests += [(None, playlists[pid]) for pid in pids[25:30] * 2]
    texts = [
        " \t\r\n".join(track or "" for track in track_list) if track_list else None
        for track_list in playlists.values()
    ]
    tables = {
        "playlists": [
            (pid, rng.choice(["mix", "", None]), track_list)
            for pid, track_list in playlists.items()
        ],
        "playlist_updates": _make_updates(rng, playlists),
        "track_adds": track_adds + rng.choices(track_adds, k=200),
        "track_catalog": [
            (
                track,
                rng.choice([None, "", track[:6], track[-1:]]),
                rng.choice([None, i, i // 3, rng.randrange(8)]),
                (
                    {name: rng.choice(feature_values) for name in AUDIO_FEATURES}
                    if rng.random() < 0.9
                    else None
                ),
            )
            for i, track in enumerate(tracks)
            if rng.random() < 0.85 and not track.startswith("half")
        ],
        "search_requests": [
            (i, pid, track_list, MIDNIGHT)
            for i, (pid, track_list) in enumerate(requests)
        ],
        "pair_reviews": [
            (n, a, b, rng.choice([a == b, a == b, True, False, None]))
            for n, (a, b) in enumerate(reviewed_pairs)
        ],
        "lsh_buckets": _make_index_rows(rng, playlists),
        "slice_files": list(slices.items()),
        "slice_archives": list(_make_archives(slices).items()),
        "corpus_lines": _make_corpus_lines(),
        "pair_lines": _pair_lines(rng, playlists),
        "documents": list(
            enumerate([*texts, "no break\x0b" * 30, "no break\x0b" * 30])
        ),
        "lineitem": [
            (min(rng.randrange(80), 60), rng.choice([None, *range(9)]))
            for _ in range(200)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)

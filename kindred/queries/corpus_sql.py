"""DuckDB reference SQL for the `corpus` queries."""

from kindred.queries.shared_sql import (
    LATEST_UPDATES_CTE,
    MEMBERS_CTE,
    USABLE_AUDIO_PREDICATE,
)

PLAYLISTS_MIN_SIZE = """
SELECT pid, len(tracks)::INT AS entries, len(list_distinct(tracks))::INT AS distinct_tracks
FROM playlists WHERE len(tracks) >= 20
"""

PLAYLIST_LOOKUP = """
SELECT request_id, r.pid, p.pid IS NOT NULL AS found, p.name, p.tracks
FROM search_requests r LEFT JOIN playlists p ON r.pid = p.pid WHERE r.pid IS NOT NULL
"""

CORPUS_PROFILE = """
SELECT count(*) AS playlists, count(*) FILTER (length >= 20) AS eligible,
       avg(length) AS mean_length, median(length) AS median_length, max(length)::INT AS max_length
FROM (SELECT coalesce(len(tracks), 0) AS length FROM playlists)
"""

CATALOG_COVERAGE = f"""
WITH {MEMBERS_CTE}
SELECT pid, count(item)::INT AS distinct_tracks, count(track_uri)::INT AS listed,
       count(artist_uri)::INT AS with_artist, (count(*) FILTER ({USABLE_AUDIO_PREDICATE}))::INT AS with_audio
FROM playlists LEFT JOIN members USING (pid) LEFT JOIN track_catalog ON item = track_uri GROUP BY pid
"""

CORPUS_MERGE_UPDATES = f"""
WITH {LATEST_UPDATES_CTE}
SELECT pid, name, tracks, update_id FROM latest WHERE NOT deleted
UNION ALL
SELECT pid, name, tracks, NULL FROM playlists ANTI JOIN latest USING (pid)
"""

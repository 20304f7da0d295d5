"""DuckDB reference SQL for the `pairs` queries."""

from kindred.queries.shared_sql import (
    ELIGIBLE_MEMBERS_CTE,
    LATEST_UPDATES_CTE,
    USABLE_AUDIO_PREDICATE,
    overlap_subquery,
)

JACCARD_SCORES = """
WITH sets AS (SELECT pid, coalesce(list_distinct(tracks), []) AS items FROM playlists)
SELECT review_id,
       if(a.pid IS NULL OR b.pid IS NULL, NULL, len(list_intersect(a.items, b.items)))::INT AS shared_tracks,
       (len(a.items) + len(b.items) - shared_tracks)::INT AS all_tracks,
       if(all_tracks = 0, 0, shared_tracks / all_tracks) AS jaccard
FROM pair_reviews LEFT JOIN sets a ON pid_a = a.pid LEFT JOIN sets b ON pid_b = b.pid
"""

GROUND_TRUTH_PAIRS = f"""
WITH {ELIGIBLE_MEMBERS_CTE}
SELECT pid_a, pid_b, jaccard FROM {overlap_subquery("eligible_members")} WHERE pid_a < pid_b AND jaccard >= 0.5
"""

PAIRS_REFRESH = f"""
WITH {ELIGIBLE_MEMBERS_CTE}, {LATEST_UPDATES_CTE},
new_members AS (
    SELECT * FROM eligible_members ANTI JOIN latest USING (pid)
    UNION ALL
    SELECT pid, unnest(list_distinct(tracks)) FROM latest WHERE NOT deleted AND len(tracks) >= 20
),
old_pairs AS (SELECT pid_a, pid_b, jaccard AS old_jaccard FROM {overlap_subquery("eligible_members")} WHERE jaccard >= 0.5),
new_pairs AS (SELECT pid_a, pid_b, jaccard AS new_jaccard FROM {overlap_subquery("new_members")} WHERE jaccard >= 0.5)
SELECT pid_a, pid_b,
       CASE WHEN old_jaccard IS NULL THEN 'added' WHEN new_jaccard IS NULL THEN 'removed' ELSE 'rescored' END AS change,
       old_jaccard, new_jaccard
FROM old_pairs FULL JOIN new_pairs USING (pid_a, pid_b)
WHERE pid_a < pid_b AND old_jaccard IS DISTINCT FROM new_jaccard
"""

HYBRID_PAIR_SCORES = f"""
WITH {ELIGIBLE_MEMBERS_CTE},
listed AS (SELECT * FROM eligible_members JOIN track_catalog ON item = track_uri),
artists AS (SELECT DISTINCT pid, artist_uri AS item FROM listed WHERE artist_uri IS NOT NULL),
sounds AS (
    SELECT pid, [avg(audio.energy), avg(audio.valence), avg(audio.danceability), avg(audio.acousticness)] AS sound
    FROM listed WHERE {USABLE_AUDIO_PREDICATE} GROUP BY pid
)
SELECT pid_a, pid_b, by_track.jaccard, coalesce(by_artist.jaccard, 0) AS artist_jaccard,
       1 - list_distance(a.sound, b.sound) / 2 AS audio_score,
       list_avg([by_track.jaccard, artist_jaccard, audio_score]) AS hybrid
FROM {overlap_subquery("eligible_members")} by_track LEFT JOIN {overlap_subquery("artists")} by_artist USING (pid_a, pid_b)
LEFT JOIN sounds a ON pid_a = a.pid LEFT JOIN sounds b ON pid_b = b.pid
WHERE pid_a < pid_b AND 10 * by_track.shared >= 3 * by_track.combined
"""

PAIRS_BY_RECORDING = f"""
WITH {ELIGIBLE_MEMBERS_CTE},
recordings AS (
    SELECT DISTINCT pid, if(recording_id IS NULL, '?' || m.item, recording_id::VARCHAR) AS item
    FROM eligible_members m LEFT JOIN track_catalog ON m.item = track_uri
)
SELECT pid_a, pid_b, by_recording.jaccard AS recording_jaccard, coalesce(by_track.jaccard, 0) AS track_jaccard
FROM {overlap_subquery("recordings")} by_recording LEFT JOIN {overlap_subquery("eligible_members")} by_track USING (pid_a, pid_b)
WHERE pid_a < pid_b AND by_recording.jaccard >= 0.5
"""

PAIRS_FROM_ADDS = f"""
WITH additions AS (SELECT DISTINCT * FROM track_adds WHERE track_uri IS NOT NULL),
members AS (SELECT DISTINCT pid, track_uri AS item FROM additions QUALIFY count(*) OVER (PARTITION BY pid) >= 20)
SELECT pid_a, pid_b, shared::INT AS shared_tracks, jaccard
FROM {overlap_subquery("members")} WHERE pid_a < pid_b AND jaccard >= 0.5
"""

SIMILAR_TRACKS = f"""
WITH audiences AS (
    SELECT track AS pid, playlist AS item
    FROM (SELECT unnest(list_distinct(tracks)) AS track, pid AS playlist FROM playlists)
    QUALIFY count(*) OVER (PARTITION BY track) >= 20
)
SELECT pid_a AS track_a, pid_b AS track_b, shared AS shared_playlists, jaccard
FROM {overlap_subquery("audiences")} WHERE pid_a < pid_b AND 10 * shared >= 3 * combined
"""

BASKET_PAIRS = f"""
WITH baskets AS (SELECT DISTINCT l_orderkey AS pid, l_partkey AS item FROM lineitem WHERE l_partkey IS NOT NULL)
SELECT pid_a AS order_a, pid_b AS order_b, jaccard FROM {overlap_subquery("baskets")} WHERE pid_a < pid_b AND jaccard >= 0.5
"""

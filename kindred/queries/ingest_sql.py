"""DuckDB reference SQL for the `ingest` queries."""

PAIRS_CSV_LOAD = """
WITH fields AS (
    SELECT split_part(file_name, '/', 1) AS folder,
           [if(regexp_full_match(field, '[+-]?[0-9]+|"[+-]?[0-9]+"'), try_cast(trim(field, '"') AS BIGINT), NULL)
            FOR field IN string_split(line, ',')] AS ids
    FROM pair_lines
)
SELECT DISTINCT folder, least(ids[1], ids[2]) AS pid_a, greatest(ids[1], ids[2]) AS pid_b
FROM fields WHERE ids[1] IS NOT NULL AND ids[2] IS NOT NULL
"""

PLAYLISTS_FROM_ADDS = """
SELECT pid, list(track_uri ORDER BY added_at NULLS LAST, track_uri) AS tracks, count(*)::INT AS entries
FROM (SELECT DISTINCT * FROM track_adds WHERE track_uri IS NOT NULL) GROUP BY pid
"""

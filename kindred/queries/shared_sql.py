"""DuckDB SQL fragments shared by the `*_sql` modules. Sets are compared with a naive join on every item."""

# One row per playlist and distinct non-null track.
MEMBERS_CTE = """members AS (
    SELECT DISTINCT pid, item FROM (SELECT pid, unnest(tracks) AS item FROM playlists) WHERE item IS NOT NULL
)"""

# `members`, restricted to playlists that pass the size filter.
ELIGIBLE_MEMBERS_CTE = f"""{MEMBERS_CTE},
eligible AS (SELECT pid FROM playlists WHERE len(tracks) >= 20),
eligible_members AS (SELECT * FROM members SEMI JOIN eligible USING (pid))"""

# The latest update for each pid.
LATEST_UPDATES_CTE = """latest AS (
    SELECT * FROM playlist_updates
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC, update_id DESC) = 1
)"""

# Check for NaN explicitly: Parquet statistics ignore it, so DuckDB may skip a range check that NaN would fail.
USABLE_AUDIO_PREDICATE = (
    "audio.energy BETWEEN 0 AND 1 AND audio.valence BETWEEN 0 AND 1"
    " AND audio.danceability BETWEEN 0 AND 1 AND audio.acousticness BETWEEN 0 AND 1"
    " AND NOT isnan(audio.energy + audio.valence + audio.danceability + audio.acousticness)"
)


def overlap_subquery(left: str, right: str | None = None) -> str:
    """Build a subquery that computes Jaccard similarity for each overlapping pair of sets from `left` and `right`."""
    right = right or left
    return f"""(
    SELECT pid_a, pid_b, shared, size_a + size_b - shared AS combined, shared / combined AS jaccard
    FROM (SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS shared
          FROM {left} a JOIN {right} b USING (item) GROUP BY ALL)
    JOIN (SELECT pid AS pid_a, count(*) AS size_a FROM {left} GROUP BY ALL) USING (pid_a)
    JOIN (SELECT pid AS pid_b, count(*) AS size_b FROM {right} GROUP BY ALL) USING (pid_b)
)"""

"""DuckDB reference SQL for the `search` queries."""

from kindred.queries.shared_sql import LATEST_UPDATES_CTE, MEMBERS_CTE, overlap_subquery

_TARGET_MEMBERS_CTE = f"{MEMBERS_CTE}, target_members AS (SELECT * FROM members SEMI JOIN search_requests USING (pid))"

SEARCH_EXACT = f"""
WITH {_TARGET_MEMBERS_CTE}
SELECT request_id, pid_b AS pid, jaccard,
       (row_number() OVER (PARTITION BY request_id ORDER BY jaccard DESC, pid_b))::INT AS rank
FROM search_requests r JOIN {overlap_subquery("target_members", "members")} ON r.pid = pid_a
WHERE pid_a != pid_b AND jaccard > 0.5
"""

SEARCH_TOPK = f"""
WITH {_TARGET_MEMBERS_CTE},
scores AS (
    SELECT pid_a, pid_b, jaccard FROM {overlap_subquery("target_members", "members")}
    UNION ALL
    SELECT pid, unnest((SELECT min(pid, 11) FROM playlists)), 0 FROM playlists SEMI JOIN search_requests USING (pid)
)
SELECT pid_a AS target_pid, (row_number() OVER (PARTITION BY pid_a ORDER BY max(jaccard) DESC, pid_b))::INT AS rank,
       pid_b AS pid, max(jaccard) AS jaccard
FROM scores WHERE pid_a != pid_b GROUP BY pid_a, pid_b QUALIFY rank <= 10
"""

MATCH_NEW_PLAYLISTS = f"""
WITH {MEMBERS_CTE}, {LATEST_UPDATES_CTE},
newcomers AS (SELECT * FROM latest ANTI JOIN playlists USING (pid) WHERE NOT deleted),
new_members AS (SELECT pid, unnest(list_distinct(tracks)) AS item FROM newcomers)
SELECT pid, count(pid_b) AS matches, first(pid_b ORDER BY jaccard DESC, pid_b) AS best_pid, max(jaccard) AS best_jaccard
FROM newcomers LEFT JOIN {overlap_subquery("new_members", "members")} ON pid = pid_a AND jaccard >= 0.5 GROUP BY pid
"""

"""DuckDB reference SQL for the `families` queries."""

from kindred.queries.shared_sql import MEMBERS_CTE

IDENTICAL_PLAYLISTS = f"""
WITH {MEMBERS_CTE}
SELECT pid, min(pid) OVER (PARTITION BY items) AS group_pid, count(*) OVER (PARTITION BY items) AS group_size
FROM (SELECT pid, list(item ORDER BY item) AS items FROM members GROUP BY pid) QUALIFY group_size > 1
"""

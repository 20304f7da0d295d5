"""DuckDB reference SQL for the `suggestions` queries."""

from kindred.queries.shared_sql import ELIGIBLE_MEMBERS_CTE, overlap_subquery

RECOMMEND_TRACKS = f"""
WITH {ELIGIBLE_MEMBERS_CTE},
offers AS (
    SELECT pid_a AS pid, item, sum(1000 * shared // combined)::BIGINT AS score, count(*) AS supporters
    FROM {overlap_subquery("eligible_members")} JOIN eligible_members m ON pid_b = m.pid
    WHERE 10 * shared >= 3 * combined GROUP BY pid_a, item
)
SELECT pid, (row_number() OVER (PARTITION BY pid ORDER BY score DESC, item))::INT AS rank, item AS track_uri,
       score, supporters
FROM offers ANTI JOIN eligible_members USING (pid, item) QUALIFY rank <= 10
"""

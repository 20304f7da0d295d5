"""DuckDB reference SQL for the `evaluation` queries."""

from kindred.queries.pairs_sql import GROUND_TRUTH_PAIRS
from kindred.queries.shared_sql import ELIGIBLE_MEMBERS_CTE, overlap_subquery

PAIR_SCORE_HISTOGRAM = f"""
WITH {ELIGIBLE_MEMBERS_CTE},
scored AS (SELECT 10 * shared // combined AS tenth FROM {overlap_subquery("eligible_members")} WHERE pid_a < pid_b),
high AS (SELECT range AS tenth, count(scored.tenth) AS pairs FROM range(3, 11) LEFT JOIN scored ON range = scored.tenth
         GROUP BY range),
tenths AS (
    SELECT * FROM high
    UNION ALL
    SELECT 0, count(*) * (count(*) - 1) // 2 - (SELECT sum(pairs) FROM high) FROM eligible
)
SELECT tenth::INT AS tenth, pairs::BIGINT AS pairs, (sum(pairs) OVER (ORDER BY tenth DESC))::BIGINT AS pairs_at_least
FROM tenths
"""

BANDING_CHOICE = f"""
WITH truth AS ({GROUND_TRUTH_PAIRS}),
cuts AS (SELECT bands, 128 // bands AS rows_per_band FROM (SELECT unnest([1, 2, 4, 8, 16, 32, 64, 128]) AS bands)),
recalls AS (
    SELECT *, pow(1 / bands, 1 / rows_per_band) AS s_star,
           coalesce((SELECT round(avg(1 - pow(1 - pow(jaccard, rows_per_band), bands)), 9) FROM truth), 0)
               AS expected_recall
    FROM cuts
)
SELECT *, bands IS NOT DISTINCT FROM (SELECT min(bands) FROM recalls WHERE expected_recall >= 0.9) AS chosen
FROM recalls
"""

-- uses: normalized_requests
WITH rated AS (
    SELECT category, resolution_hours AS x, satisfaction_rating AS y
    FROM normalized_requests
    WHERE status = 'cerrado' AND x IS NOT NULL AND y IS NOT NULL
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_hours + count(*) OVER by_hours) / 2 AS x_rank,
        (rank() OVER by_rating + count(*) OVER by_rating) / 2 AS y_rank
    FROM rated
    WINDOW
        by_hours AS (PARTITION BY category ORDER BY x),
        by_rating AS (PARTITION BY category ORDER BY y)
)
SELECT
    category,
    count(*) AS rated_requests,
    avg(y) FILTER (x <= 72) AS avg_within_sla,
    avg(y) FILTER (x > 72) AS avg_after_breach,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
FROM ranked
GROUP BY category

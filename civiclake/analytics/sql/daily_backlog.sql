-- uses: normalized_requests
WITH events AS (
    SELECT category, created_at AS calendar_date, 1 AS change
    FROM normalized_requests
    WHERE created_at IS NOT NULL AND status IN ('abierto', 'en_proceso', 'cerrado', 'anulado')
    UNION ALL
    SELECT category, if(closed_at >= created_at, closed_at, created_at), -1
    FROM normalized_requests
    WHERE created_at IS NOT NULL AND status IN ('cerrado', 'anulado')
),
calendar AS (
    SELECT
        category,
        unnest((
            SELECT generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)
            FROM events
        ))::DATE AS calendar_date
    FROM (SELECT DISTINCT category FROM events)
)
SELECT
    category,
    calendar_date,
    count(*) FILTER (change = 1) AS opened,
    count(*) FILTER (change = -1) AS finished,
    sum(opened - finished) OVER (PARTITION BY category ORDER BY calendar_date)::BIGINT AS backlog
FROM calendar LEFT JOIN events USING (category, calendar_date)
GROUP BY category, calendar_date

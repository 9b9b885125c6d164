-- uses: normalized_requests
WITH spells AS (
    SELECT category, closed_at - created_at AS duration, true AS closed
    FROM normalized_requests
    WHERE status = 'cerrado' AND closed_at >= created_at
    UNION ALL
    SELECT category, (SELECT max(created_at) FROM stored_requests) - created_at, false
    FROM normalized_requests
    WHERE status IN ('abierto', 'en_proceso') AND created_at IS NOT NULL
),
steps AS (
    SELECT
        category,
        duration,
        1 - count(*) / (
            SELECT count(*) FROM spells WHERE category = s.category AND duration >= s.duration
        ) AS survival
    FROM spells AS s
    WHERE closed
    GROUP BY category, duration
)
SELECT
    category,
    horizon_days,
    count(*) FILTER (duration >= horizon_days) AS at_risk,
    count(*) FILTER (closed AND duration <= horizon_days) AS closed_by,
    coalesce((
        SELECT product(survival) FROM steps WHERE category = h.category AND duration <= horizon_days
    ), 1) AS open_share
FROM (SELECT *, unnest([0, 1, 3, 7, 14, 30, 90]) AS horizon_days FROM spells) AS h
GROUP BY category, horizon_days

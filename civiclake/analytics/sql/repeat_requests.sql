-- uses: normalized_requests
WITH gaps AS (
    SELECT
        *,
        created_at - lag(created_at) OVER (
            PARTITION BY citizen_id, category ORDER BY created_at, request_id
        ) AS gap
    FROM normalized_requests
    WHERE created_at IS NOT NULL AND citizen_id <> 'CIU-00000000'
),
episodes AS (
    SELECT
        *,
        count(*) FILTER (gap > 30) OVER (
            PARTITION BY citizen_id, category ORDER BY created_at, request_id
        ) AS episode
    FROM gaps
)
SELECT
    citizen_id,
    category,
    min(created_at) AS first_date,
    max(created_at) AS last_date,
    first(request_id ORDER BY created_at, request_id) AS first_request_id,
    last(request_id ORDER BY created_at, request_id) AS last_request_id,
    count(*) AS request_count,
    count(DISTINCT office_id) AS office_count
FROM episodes
GROUP BY citizen_id, category, episode
HAVING count(*) > 1

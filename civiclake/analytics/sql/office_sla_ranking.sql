-- uses: gold_detail
WITH offices AS (
    SELECT
        year,
        office_id,
        office_name,
        categoria_principal,
        count(*) AS closed_requests,
        count(*) FILTER (resolution_hours <= 72) AS on_time
    FROM gold_detail
    WHERE created_at IS NOT NULL AND status = 'cerrado' AND categoria_principal IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        * EXCLUDE on_time,
        on_time / closed_requests AS closed_within_sla_rate,
        sum(on_time) OVER peers / sum(closed_requests) OVER peers AS peer_rate,
        rank() OVER (peers ORDER BY on_time / closed_requests DESC)::INT AS peer_rank
    FROM offices
    WINDOW peers AS (PARTITION BY year, categoria_principal)
)
SELECT r.*, p.peer_rank AS previous_rank
FROM ranked AS r LEFT JOIN ranked AS p ON p.office_id = r.office_id AND p.year = r.year - 1

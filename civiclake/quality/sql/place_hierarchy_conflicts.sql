-- uses: normalized_requests
WITH links AS (
    SELECT 'district' AS place_level, district AS place_name, province AS parent_name
    FROM normalized_requests
    UNION ALL
    SELECT 'province', province, department FROM normalized_requests
),
pairs AS (
    SELECT *, count(*) AS request_count
    FROM links
    WHERE 'desconocido' NOT IN (place_name, parent_name)
    GROUP BY ALL
)
SELECT
    *,
    request_count / sum(request_count) OVER place AS parent_share,
    row_number() OVER (place ORDER BY request_count DESC, parent_name) = 1 AS is_main
FROM pairs
WINDOW place AS (PARTITION BY place_level, place_name)
QUALIFY count(*) OVER place > 1

-- uses: gold_mart
WITH cells AS (
    FROM (
        SELECT total_requests, COLUMNS(* EXCLUDE total_requests)::VARCHAR
        FROM gold_mart WHERE is_lifetime = 1
    )
    UNPIVOT INCLUDE NULLS (value FOR dimension_name IN (COLUMNS(* EXCLUDE total_requests)))
)
SELECT
    dimension_name,
    count(c.total_requests) AS total_cells,
    count(c.total_requests) FILTER (value IS NULL OR value = 'desconocido') AS unknown_cells,
    coalesce(sum(c.total_requests), 0)::BIGINT AS total_requests,
    coalesce(sum(c.total_requests) FILTER (value IS NULL OR value = 'desconocido'), 0)::BIGINT
        AS unknown_requests,
    coalesce(unknown_requests / sum(c.total_requests), 0) AS unknown_share
FROM unnest([
    'category', 'request_type', 'channel', 'status', 'priority', 'department', 'province',
    'district', 'office_id', 'office_name', 'categoria_principal'
]) AS dimensions(dimension_name)
LEFT JOIN cells AS c USING (dimension_name)
GROUP BY dimension_name

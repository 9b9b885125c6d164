-- uses: normalized_requests
WITH reports AS (
    SELECT request_id, subcategory, created_at, radians(latitude) AS lat, radians(longitude) AS lon
    FROM normalized_requests
    WHERE subcategory <> 'desconocido'
        AND latitude BETWEEN -19.5 AND -0.5 AND longitude BETWEEN -82.5 AND -68
)
SELECT
    a.request_id,
    count(*) AS match_count,
    first(b.request_id ORDER BY b.created_at, b.request_id) AS original_request_id,
    max(days_back)::INT AS days_apart
FROM (SELECT *, unnest([0, 1, 2]) AS days_back FROM reports) AS a
JOIN reports AS b ON b.subcategory = a.subcategory AND b.created_at = a.created_at - days_back
WHERE (days_back > 0 OR b.request_id < a.request_id)
    AND 2 * 6371000 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
    )) <= 100
GROUP BY a.request_id

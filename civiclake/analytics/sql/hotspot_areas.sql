-- uses: normalized_requests
WITH RECURSIVE located AS (
    SELECT
        *,
        try_cast(floor(latitude * 128) AS INT) AS y,
        try_cast(floor(longitude * 128) AS INT) AS x
    FROM normalized_requests
    WHERE latitude BETWEEN -19.5 AND -0.5 AND longitude BETWEEN -82.5 AND -68
),
dense AS (
    SELECT y, x FROM located GROUP BY y, x QUALIFY count(*) >= 2 * avg(count(*)) OVER ()
),
reached AS (
    SELECT y, x, {cell_y: y, cell_x: x} AS origin FROM dense
    UNION
    SELECT d.y, d.x, origin
    FROM reached AS r JOIN dense AS d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
)
SELECT
    area.cell_y,
    area.cell_x,
    count(DISTINCT (y, x)) AS cell_count,
    count(*) AS request_count,
    avg(latitude) AS center_latitude,
    avg(longitude) AS center_longitude,
    count(*) FILTER (resolution_hours > 72) AS sla_breach_count
FROM located JOIN (SELECT y, x, min(origin) AS area FROM reached GROUP BY y, x) USING (y, x)
GROUP BY ALL

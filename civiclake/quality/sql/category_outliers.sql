-- uses: normalized_requests
WITH readings AS (
    SELECT
        request_id,
        unnest(['resolution_hours', 'cost_soles']) AS field_name,
        n.category,
        unnest([s.resolution_hours, s.cost_soles]) AS field_value
    FROM stored_requests AS s JOIN normalized_requests AS n USING (request_id)
),
quartiles AS (
    SELECT
        category,
        field_name,
        quantile_cont(field_value, 0.25) AS q1,
        quantile_cont(field_value, 0.75) AS q3
    FROM readings
    WHERE isfinite(field_value)
    GROUP BY ALL
)
SELECT
    readings.*,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    if(field_value < q1, 'low', 'high') AS side
FROM readings JOIN quartiles USING (category, field_name)
WHERE isfinite(field_value)
    AND q1 < q3
    AND field_value NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9

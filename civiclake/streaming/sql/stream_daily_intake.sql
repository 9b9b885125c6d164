-- uses: request_text, request_values
SELECT
    v.created_at::DATE AS created_date,
    coalesce(lower(channel), 'desconocido') AS channel,
    count(*) FILTER (epoch(received_at - v.created_at) BETWEEN 0 AND 168 * 3600) AS on_time_rows,
    count(*) FILTER (epoch(received_at - v.created_at) > 168 * 3600) AS late_rows,
    count(*) FILTER (received_at < v.created_at) AS future_rows,
    max(received_at) AS last_received_at
FROM request_text JOIN request_values AS v USING (row_id)
WHERE v.created_at IS NOT NULL
GROUP BY ALL

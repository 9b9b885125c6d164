-- uses: checked_requests
SELECT
    received_at::DATE AS received_date,
    count(*) AS total_records,
    count(*) FILTER (is_valid) AS valid_records,
    count(*) FILTER (NOT is_valid) AS discarded_records,
    count(*) FILTER (failed_rules LIKE '%request_id_not_null%') AS request_id_not_null,
    count(*) FILTER (failed_rules LIKE '%request_id_pattern%') AS request_id_pattern,
    count(*) FILTER (failed_rules LIKE '%status_allowed%') AS status_allowed,
    count(*) FILTER (failed_rules LIKE '%channel_allowed%') AS channel_allowed,
    count(*) FILTER (failed_rules LIKE '%closed_after_created%') AS closed_after_created,
    count(*) FILTER (failed_rules LIKE '%category_in_oficinas%') AS category_in_oficinas,
    count(*) FILTER (failed_rules LIKE '%required_fields%') AS required_fields,
    count(*) FILTER (hours_warning) AS resolution_hours_coherent
FROM checked_requests
GROUP BY received_date

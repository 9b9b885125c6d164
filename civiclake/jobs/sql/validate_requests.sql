-- uses: checked_requests
SELECT
    row_id,
    request_id,
    failed_rules,
    is_valid,
    hours_warning,
    row_id > min(row_id) OVER (PARTITION BY request_id) AS repeat_warning
FROM checked_requests

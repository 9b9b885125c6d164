-- uses: validate_requests
SELECT
    count(*) AS total_records,
    count(*) FILTER (is_valid) AS valid_records,
    count(*) FILTER (NOT is_valid) AS discarded_records,
    count(*) FILTER (failed_rules LIKE '%request_id_not_null%') AS request_id_not_null,
    count(*) FILTER (failed_rules LIKE '%request_id_pattern%') AS request_id_pattern,
    count(*) FILTER (failed_rules LIKE '%status_allowed%') AS status_allowed,
    count(*) FILTER (failed_rules LIKE '%channel_allowed%') AS channel_allowed,
    0::BIGINT AS satisfaction_rating_range,
    0::BIGINT AS latitude_range,
    0::BIGINT AS longitude_range,
    count(*) FILTER (failed_rules LIKE '%closed_after_created%') AS closed_after_created,
    count(*) FILTER (hours_warning) AS resolution_hours_coherent,
    count(*) FILTER (failed_rules LIKE '%category_in_oficinas%') AS category_in_oficinas,
    0::BIGINT AS email_format,
    0::BIGINT AS phone_format,
    count(*) FILTER (failed_rules LIKE '%required_fields%') AS required_fields,
    count(*) FILTER (repeat_warning) AS request_id_duplicates
FROM validate_requests

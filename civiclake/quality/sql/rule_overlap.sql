-- uses: checked_requests
SELECT
    failed_rules,
    len(split(failed_rules, ','))::INT AS rule_count,
    count(*) AS rejected_rows,
    count(*) / sum(count(*)) OVER () AS rejected_share,
    count(DISTINCT request_id) FILTER (saved.request_id IS NULL) AS lost_requests,
    min(row_id) AS first_row_id
FROM checked_requests
LEFT JOIN (SELECT DISTINCT request_id FROM checked_requests WHERE is_valid) AS saved
    USING (request_id)
WHERE NOT is_valid
GROUP BY failed_rules

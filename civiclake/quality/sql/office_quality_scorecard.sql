-- uses: checked_requests, clean_requests
WITH sent AS (
    SELECT coalesce(office_id, '') AS office_id, failed_rules, is_valid, hours_warning, filled
    FROM checked_requests
    JOIN (
        SELECT row_id, list_count(list_value(UNPACK(COLUMNS(* EXCLUDE row_id)::VARCHAR))) AS filled
        FROM clean_requests
    ) USING (row_id)
),
faults AS (
    SELECT office_id, rule_name, count(*) AS n
    FROM (SELECT office_id, unnest(split(failed_rules, ',')) AS rule_name FROM sent WHERE NOT is_valid)
    GROUP BY ALL
)
SELECT
    office_id,
    count(*) AS total_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    rejected_rows / total_rows AS reject_rate,
    count(*) FILTER (hours_warning) AS hours_warnings,
    sum(filled) / (21 * total_rows) AS completeness,
    (SELECT first(rule_name ORDER BY n DESC, rule_name) FROM faults WHERE office_id = sent.office_id)
        AS top_rule,
    rank() OVER (ORDER BY reject_rate)::INT AS quality_rank
FROM sent
GROUP BY office_id

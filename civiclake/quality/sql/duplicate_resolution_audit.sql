-- uses: ranked_versions
SELECT
    a.request_id,
    (SELECT count(*) FROM ranked_versions WHERE request_id = a.request_id) AS versions,
    a.row_id AS kept_row_id,
    b.row_id AS runner_up_row_id,
    CASE
        WHEN a.created_at > b.created_at THEN 'date'
        WHEN a.completeness > b.completeness THEN 'completeness'
        ELSE 'file_order'
    END AS decided_by,
    a.completeness::INT AS kept_completeness,
    len([i FOR i IN range(1, 22) IF a.record[i] IS DISTINCT FROM b.record[i]])::INT
        AS differing_fields,
    len([i FOR i IN range(1, 22) IF a.record[i] IS NULL AND b.record[i] IS NOT NULL])::INT
        AS lost_fields
FROM ranked_versions AS a
JOIN ranked_versions AS b ON a.request_id = b.request_id AND a.place = 1 AND b.place = 2

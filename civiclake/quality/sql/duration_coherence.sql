-- uses: request_text, request_values
WITH compared AS (
    SELECT
        office_id,
        CASE WHEN elapsed_hours >= 0 THEN abs(v.resolution_hours - elapsed_hours) END AS gap
    FROM request_text JOIN request_values AS v USING (row_id)
    WHERE office_id IS NOT NULL AND elapsed_hours IS NOT NULL AND v.resolution_hours IS NOT NULL
)
SELECT
    office_id,
    count(*) AS compared_rows,
    count(*) - count(gap) AS inverted_rows,
    count(*) FILTER (gap <= 1) AS within_1h,
    count(*) FILTER (gap > 1 AND gap <= 24) AS within_24h,
    count(*) FILTER (gap > 24) AS beyond_24h,
    max(gap) AS max_gap_hours
FROM compared
GROUP BY office_id

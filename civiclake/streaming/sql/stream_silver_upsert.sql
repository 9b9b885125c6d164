-- uses: ranked_versions
SELECT * EXCLUDE (row_id, received_at, record, completeness, place), row_id
FROM ranked_versions
WHERE place = 1

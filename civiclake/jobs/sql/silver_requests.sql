-- uses: ranked_versions
SELECT * EXCLUDE (row_id, received_at, record, completeness, place)
FROM ranked_versions
WHERE place = 1

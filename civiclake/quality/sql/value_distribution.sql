-- uses: text_cells
SELECT
    source AS dataset,
    field_name,
    coalesce(lower(value), '') AS label,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source, field_name) AS row_share,
    count(DISTINCT original) AS spellings
FROM text_cells
WHERE field_name IN (
    'channel', 'request_type', 'category', 'subcategory', 'status', 'priority',
    'department', 'province', 'district'
)
GROUP BY source, field_name, label

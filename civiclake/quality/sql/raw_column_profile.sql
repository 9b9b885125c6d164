-- uses: text_cells, request_field_names
WITH fields AS (
    SELECT 'solicitudes' AS dataset, 'raw' AS source, field_name FROM request_field_names
    UNION ALL
    SELECT 'oficinas', 'directory', column_name
    FROM (DESCRIBE raw_offices) WHERE column_name <> 'row_id'
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY source, field_name, value) AS frequency FROM text_cells
)
SELECT
    dataset,
    field_name,
    count(frequency) AS total_rows,
    total_rows - count(value) AS missing_count,
    missing_count / greatest(total_rows, 1) AS missing_share,
    count(DISTINCT value) AS distinct_values,
    count(*) FILTER (value <> original) AS padded_count,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value,
    coalesce(max(frequency), 0) AS top_count
FROM fields LEFT JOIN counted USING (source, field_name)
GROUP BY dataset, field_name

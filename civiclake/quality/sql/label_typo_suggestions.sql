-- Edit distance works on bytes here, so each pair's characters are first mapped to single bytes.
-- uses: text_cells, silver_offices
WITH allowed AS (
    SELECT 'status' AS field_name, unnest(['abierto', 'en_proceso', 'cerrado', 'anulado']) AS label
    UNION SELECT 'channel', unnest(['web', 'presencial', 'callcenter', 'app', 'email'])
    UNION SELECT 'category', categoria_principal FROM silver_offices
),
strays AS (
    SELECT field_name, label, count(*) AS row_count
    FROM (SELECT field_name, lower(value) AS label FROM text_cells WHERE source = 'raw')
    ANTI JOIN allowed USING (field_name, label)
    WHERE field_name IN ('status', 'channel', 'category') AND label IS NOT NULL
    GROUP BY ALL
),
offers AS (
    SELECT
        field_name,
        s.label,
        a.label AS suggestion,
        list_distinct(split(s.label || a.label, '')) AS alphabet,
        levenshtein(
            array_to_string([chr(list_position(alphabet, c)) FOR c IN split(s.label, '')], ''),
            array_to_string([chr(list_position(alphabet, c)) FOR c IN split(a.label, '')], '')
        )::INT AS edit_distance
    FROM strays AS s JOIN allowed AS a USING (field_name)
)
SELECT field_name, label, row_count, suggestion, edit_distance
FROM strays LEFT JOIN (FROM offers WHERE edit_distance <= 2) USING (field_name, label)
QUALIFY row_number() OVER (PARTITION BY field_name, label ORDER BY edit_distance, suggestion) = 1

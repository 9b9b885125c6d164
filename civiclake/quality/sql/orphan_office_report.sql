-- uses: text_cells
WITH uses AS (
    SELECT
        value AS office_id,
        count(*) FILTER (source = 'raw') AS raw_rows,
        count(*) FILTER (source = 'stored') AS stored_rows,
        count(*) FILTER (source = 'directory') AS directory_rows
    FROM text_cells
    WHERE field_name = 'office_id' AND value IS NOT NULL
    GROUP BY value
)
SELECT
    office_id,
    if(directory_rows = 0, 'unknown_office', 'unused_office') AS problem,
    * EXCLUDE office_id
FROM uses
WHERE directory_rows = 0 OR raw_rows + stored_rows = 0

-- uses: request_text, text_cells
WITH incoming AS (
    SELECT
        field_name,
        date_trunc('month', received_at)::DATE AS month_start,
        lower(value) AS label,
        count(*) AS in_month
    FROM request_text
    UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (channel, request_type, category, status, priority, department)
    )
    GROUP BY ALL
),
history AS (
    SELECT field_name, lower(value) AS label, count(*) AS in_history
    FROM text_cells
    WHERE source = 'stored'
    GROUP BY ALL
),
both_sides AS (
    SELECT
        field_name,
        month_start,
        label,
        coalesce(sum(in_month), 0) AS in_month,
        coalesce(sum(in_history), 0) AS in_history
    FROM (
        FROM incoming
        UNION ALL BY NAME
        FROM history JOIN (SELECT DISTINCT field_name, month_start FROM incoming) USING (field_name)
    )
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (in_month + 0.5)::DOUBLE / sum(in_month + 0.5) OVER side AS m,
        (in_history + 0.5)::DOUBLE / sum(in_history + 0.5) OVER side AS b
    FROM both_sides
    WINDOW side AS (PARTITION BY field_name, month_start)
)
SELECT
    field_name,
    month_start,
    sum(in_month)::BIGINT AS row_count,
    sum((m - b) * ln(m / b)) AS psi,
    count(*) FILTER (in_history = 0) AS new_values
FROM shares
GROUP BY ALL

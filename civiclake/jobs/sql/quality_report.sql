-- uses: silver_requests, silver_offices, clean_requests, request_values
WITH clean_cells AS (
    SELECT 'solicitudes' AS dataset, field_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_requests)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'oficinas', field_name, value
    FROM silver_offices UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
),
clean_columns AS (
    SELECT 'solicitudes' AS dataset, column_name AS field_name FROM (DESCRIBE raw_requests)
    WHERE column_name NOT IN ('row_id', 'received_at')
    UNION ALL
    SELECT 'oficinas', column_name FROM (DESCRIBE raw_offices) WHERE column_name <> 'row_id'
),
null_counts AS (
    SELECT
        dataset,
        field_name,
        count(c.dataset) - count(value) AS missing,
        greatest(count(c.dataset), 1) AS divisor
    FROM clean_columns LEFT JOIN clean_cells AS c USING (dataset, field_name)
    GROUP BY ALL
),
ids AS (
    SELECT 'solicitudes' AS dataset, 'raw' AS stage, request_id AS id FROM raw_requests
    UNION ALL SELECT 'solicitudes', 'clean', request_id FROM silver_requests
    UNION ALL SELECT 'oficinas', 'raw', office_id FROM raw_offices
    UNION ALL SELECT 'oficinas', 'clean', office_id FROM silver_offices
),
volumes AS (
    SELECT
        dataset,
        stage,
        id_name,
        count(ids.stage) AS row_count,
        count(DISTINCT regexp_replace(coalesce(id, ''), '^(NULL|null|NaN|nan|None|none)$', ''))
            FILTER (ids.stage IS NOT NULL) AS id_count
    FROM (
        SELECT *, unnest(['raw', 'clean']) AS stage
        FROM (VALUES ('solicitudes', 'request_id'), ('oficinas', 'office_id')) AS t(dataset, id_name)
    )
    LEFT JOIN ids USING (dataset, stage)
    GROUP BY ALL
),
faults AS (
    SELECT
        count(*) FILTER (v.elapsed_hours < 0) AS invalid_date_order_raw,
        count(*) - count(c.satisfaction_rating) AS rating_out_of_range_raw,
        count(*) - count(c.latitude) AS latitude_out_of_range_raw,
        count(*) - count(c.longitude) AS longitude_out_of_range_raw,
        count(*) - count(c.contact_phone) AS invalid_phone_raw,
        count(*) - count(c.contact_email) AS invalid_email_raw
    FROM clean_requests AS c JOIN request_values AS v USING (row_id)
),
measured AS (
    SELECT unnest(['resolution_hours', 'cost_soles', 'satisfaction_rating']) AS field_name
),
quartiles AS (
    SELECT
        field_name,
        try_cast(value AS DOUBLE) AS x,
        quantile_cont(x, 0.25) OVER (PARTITION BY field_name) AS q1,
        quantile_cont(x, 0.75) OVER (PARTITION BY field_name) AS q3
    FROM measured LEFT JOIN clean_cells USING (field_name)
)
SELECT dataset, 'nulls' AS metric, field_name, missing::DOUBLE AS metric_value FROM null_counts
UNION ALL SELECT dataset, 'null_pct', field_name, missing / divisor FROM null_counts
UNION ALL SELECT dataset, 'rows_' || stage, '*', row_count FROM volumes
UNION ALL
SELECT dataset, 'duplicate_' || id_name || '_' || stage, '*', row_count - id_count FROM volumes
UNION ALL SELECT 'solicitudes', metric, '*', n FROM faults UNPIVOT (n FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT
    'solicitudes',
    'outliers_clean',
    field_name,
    count(*) FILTER (
        q1 < q3 AND (x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9)
    )
FROM quartiles
GROUP BY field_name

-- uses: text_cells, request_field_names
WITH known AS (
    SELECT * FROM quality_rules SEMI JOIN request_field_names USING (field_name)
    WHERE rule_kind IN ('required', 'allowed', 'range', 'digits', 'length', 'unique')
),
checks AS (
    SELECT
        k.*,
        c.source,
        c.value,
        CASE rule_kind
            WHEN 'range' THEN try_cast(
                regexp_extract(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE
            )
            WHEN 'digits' THEN length(regexp_replace(value, '\D', '', 'g'))
            ELSE length(value)
        END AS size
    FROM known AS k
    LEFT JOIN (FROM text_cells WHERE source = 'raw') AS c USING (field_name)
),
counts AS (
    SELECT
        rule_id,
        if(rule_kind = 'required', count(source), count(value)) AS checked_rows,
        checked_rows - CASE rule_kind
            WHEN 'required' THEN count(value)
            WHEN 'unique' THEN count(DISTINCT value)
            WHEN 'allowed' THEN count(value) FILTER (list_contains(allowed_values, lower(value)))
            ELSE count(value) FILTER (
                isfinite(size)
                AND (min_value IS NULL OR isnan(min_value) OR size >= min_value)
                AND (max_value IS NULL OR isnan(max_value) OR size <= max_value)
            )
        END AS failed_rows
    FROM checks
    GROUP BY rule_id, rule_kind
)
SELECT
    rule_id,
    checked_rows,
    failed_rows,
    CASE
        WHEN failed_rows IS NULL THEN 'invalid'
        WHEN failed_rows = 0 THEN 'passed'
        ELSE if(severity = 'reject', 'failed', 'warned')
    END AS outcome
FROM quality_rules LEFT JOIN counts USING (rule_id)

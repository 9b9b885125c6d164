-- uses: gold_mart
WITH candidate_rows AS (SELECT * FROM gold_mart),
cells AS (SELECT * FROM {{view_choices}} WHERE wants.place AND wants.lifetime = (is_lifetime = 1)),
offered AS (
    SELECT view_id, 'year' AS facet, year::VARCHAR AS option_value, year AS number
    FROM cells WHERE is_lifetime = 0
    UNION
    SELECT view_id, 'month', month::VARCHAR, month FROM cells WHERE is_lifetime = 0 AND wants.year
    UNION
    SELECT view_id, 'category', category, NULL FROM cells WHERE wants.year AND wants.month
    UNION
    SELECT view_id, 'channel', channel, NULL
    FROM cells WHERE wants.year AND wants.month AND wants.category
    UNION
    SELECT view_id, 'status', status, NULL
    FROM cells WHERE wants.year AND wants.month AND wants.category AND wants.channel
)
SELECT
    view_id,
    facet,
    option_value,
    if(facet = 'month', [
        'Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio',
        'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'
    ][number], option_value) AS option_label,
    row_number() OVER (PARTITION BY view_id, facet ORDER BY number, option_value)::INT AS sort_order
FROM offered

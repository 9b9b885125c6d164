-- uses: gold_mart
WITH candidate_rows AS (SELECT * FROM gold_mart)
SELECT * EXCLUDE (wants, passes)
FROM {{view_choices}}
WHERE passes AND wants.lifetime = (is_lifetime = 1)

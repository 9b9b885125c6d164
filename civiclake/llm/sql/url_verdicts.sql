-- By brute force: every rule is tried on every URL.
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id, url,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict, url
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1

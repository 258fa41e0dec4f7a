WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), rests AS (
    SELECT page_id,
           split_part(split_part(if(contains(url, '://'), url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS rest
    FROM pages
), parts AS (
    SELECT page_id,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           rest[length(split_part(rest, '/', 1)) + 1:] AS path
    FROM rests
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p
LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1

-- Rows written per flat run and clean table (zeros included).
WITH runs AS (SELECT source, search_query FROM keyword_runs WHERE format = 'flat'),
tables AS (SELECT unnest(['posts', 'users', 'mentions', 'urls', 'hashtags']) AS "table"),
counts AS (
  SELECT source, search_query, 'posts' AS "table", count(*) AS rows FROM ({{FLAT_POSTS}}) GROUP BY ALL UNION ALL
  SELECT source, search_query, 'users', count(*) FROM ({{FLAT_USERS}}) GROUP BY ALL UNION ALL
  SELECT source, search_query, 'mentions', count(*) FROM ({{FLAT_MENTIONS}}) GROUP BY ALL UNION ALL
  SELECT source, search_query, 'urls', count(*) FROM ({{FLAT_URLS}}) GROUP BY ALL UNION ALL
  SELECT source, search_query, 'hashtags', count(*) FROM ({{FLAT_HASHTAGS}}) GROUP BY ALL)
SELECT r.source, r.search_query, t."table", coalesce(c.rows, 0) AS rows
FROM runs r CROSS JOIN tables t
LEFT JOIN counts c ON c.source = r.source AND c.search_query = r.search_query AND c."table" = t."table"

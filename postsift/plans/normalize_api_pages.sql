-- Rows written per clean table for the API run (zeros included).
WITH run AS (SELECT source, search_query FROM keyword_runs WHERE format = 'nested'),
counts AS (
  SELECT 'posts' AS "table", (SELECT count(*) FROM ({{API_POSTS}})) AS rows UNION ALL
  SELECT 'users', (SELECT count(*) FROM ({{API_USERS}})) UNION ALL
  SELECT 'mentions', (SELECT count(*) FROM ({{API_MENTIONS}})) UNION ALL
  SELECT 'annotations', (SELECT count(*) FROM ({{API_ANNOTATIONS}})) UNION ALL
  SELECT 'context_annotations', (SELECT count(*) FROM ({{API_CONTEXT}})) UNION ALL
  SELECT 'urls', (SELECT count(*) FROM ({{API_URLS}})) UNION ALL
  SELECT 'hashtags', (SELECT count(*) FROM ({{API_HASHTAGS}})))
SELECT run.source, run.search_query, counts."table", counts.rows FROM run, counts

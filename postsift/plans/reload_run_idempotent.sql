-- Stored rows per run after loading maelis, oren and maelis again (overwrite).
WITH p AS ({{REPORT_POSTS}}), u AS ({{USERS}}),
runs AS (SELECT * FROM (VALUES ('dataset', 'maelis'), ('dataset', 'oren')) v(source, search_query)),
rp AS (SELECT p.* FROM p JOIN runs USING (source, search_query)),
kids AS (
  SELECT 'mentions' AS "table", tweet_id, user_id AS v1, username AS v2 FROM ({{FLAT_MENTIONS}}) UNION
  SELECT 'urls', tweet_id, display_url, NULL FROM ({{FLAT_URLS}}) UNION
  SELECT 'hashtags', tweet_id, tag, NULL FROM ({{FLAT_HASHTAGS}})),
counts AS (
  SELECT source, search_query, 'posts' AS "table", count(*) AS rows FROM rp GROUP BY ALL UNION ALL
  SELECT r.source, r.search_query, 'users', count(*) FROM u
    JOIN (SELECT DISTINCT source, search_query, user_id FROM rp) r USING (user_id) GROUP BY ALL UNION ALL
  SELECT r.source, r.search_query, k."table", count(*) FROM (SELECT DISTINCT * FROM kids) k
    JOIN (SELECT DISTINCT source, search_query, tweet_id FROM rp) r USING (tweet_id) GROUP BY ALL),
tables AS (SELECT unnest(['posts', 'users', 'mentions', 'urls', 'hashtags']) AS "table")
SELECT r.source, r.search_query, t."table", coalesce(c.rows, 0) AS rows
FROM runs r CROSS JOIN tables t
LEFT JOIN counts c ON c.source = r.source AND c.search_query = r.search_query AND c."table" = t."table"

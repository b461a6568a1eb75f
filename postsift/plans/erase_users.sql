-- Clean rows removed and kept when two users are erased from every flat run.
WITH ids AS (SELECT unnest(['1900000001', '1900000004']) AS id),
gone AS (SELECT DISTINCT tweet_id FROM ({{FLAT_POSTS}}) WHERE user_id IN (SELECT id FROM ids)),
marked AS (
  SELECT 'posts' AS "table", tweet_id IN (SELECT tweet_id FROM gone) AS gone FROM ({{FLAT_POSTS}}) UNION ALL
  SELECT 'users', user_id IN (SELECT id FROM ids) FROM ({{FLAT_USERS}}) UNION ALL
  SELECT 'mentions', tweet_id IN (SELECT tweet_id FROM gone)
    OR list_has_any(string_split(user_id, ' '), (SELECT list(id) FROM ids)) FROM ({{FLAT_MENTIONS}}) UNION ALL
  SELECT 'urls', tweet_id IN (SELECT tweet_id FROM gone) FROM ({{FLAT_URLS}}) UNION ALL
  SELECT 'hashtags', tweet_id IN (SELECT tweet_id FROM gone) FROM ({{FLAT_HASHTAGS}}))
SELECT t."table", count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS kept
FROM (SELECT unnest(['posts', 'users', 'mentions', 'urls', 'hashtags']) AS "table") t
LEFT JOIN marked m ON m."table" = t."table"
GROUP BY t."table"

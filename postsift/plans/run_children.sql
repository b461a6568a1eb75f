WITH p AS ({{REPORT_POSTS}}),
ids AS (SELECT DISTINCT tweet_id FROM p WHERE source = 'dataset' AND search_query = 'maelis'),
kids AS (
  SELECT 'mention' AS kind, tweet_id, user_id AS value, username FROM ({{FLAT_MENTIONS}}) UNION ALL
  SELECT 'url', tweet_id, display_url, NULL FROM ({{FLAT_URLS}}) UNION ALL
  SELECT 'hashtag', tweet_id, tag, NULL FROM ({{FLAT_HASHTAGS}}))
SELECT DISTINCT kind, tweet_id, value, username FROM kids WHERE tweet_id IN (SELECT tweet_id FROM ids)

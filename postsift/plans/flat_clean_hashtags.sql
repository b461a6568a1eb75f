-- Hashtag cells split on every single space; empty pieces kept.
SELECT DISTINCT source, search_query, tweet_id, tag FROM (
  SELECT k.source, k.search_query, e.status_id AS tweet_id, unnest(string_split(e.hashtags, ' ')) AS tag
  FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
  WHERE e.hashtags IS NOT NULL)

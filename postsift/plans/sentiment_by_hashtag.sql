WITH h AS (
  SELECT DISTINCT e.status_id AS tweet_id, unnest(string_split(e.hashtags, ' ')) AS tag
  FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
  WHERE e.hashtags IS NOT NULL), l AS ({{CURRENT_LABELS}})
SELECT tag, sentiment, count(DISTINCT tweet_id) AS posts
FROM h JOIN l USING (tweet_id) WHERE tag <> '' AND sentiment IS NOT NULL GROUP BY ALL

WITH h AS (
  SELECT DISTINCT e.status_id AS tweet_id, unnest(string_split(e.hashtags, ' ')) AS tag
  FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
  WHERE e.hashtags IS NOT NULL),
c AS (SELECT tag, count(DISTINCT tweet_id) AS posts FROM h WHERE tag <> '' GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, tag) AS INTEGER) AS rank, tag, posts
FROM c ORDER BY posts DESC, tag LIMIT 50

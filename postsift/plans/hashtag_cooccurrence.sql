WITH h AS (
  SELECT DISTINCT e.status_id AS tweet_id, unnest(string_split(e.hashtags, ' ')) AS tag
  FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
  WHERE e.hashtags IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.tweet_id) AS posts
FROM h a JOIN h b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
WHERE a.tag <> '' GROUP BY a.tag, b.tag

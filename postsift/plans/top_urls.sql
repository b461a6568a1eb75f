WITH x AS (
  SELECT DISTINCT e.status_id AS tweet_id, e.urls_url AS display_url
  FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
  WHERE e.urls_url IS NOT NULL),
c AS (SELECT display_url, count(DISTINCT tweet_id) AS posts FROM x GROUP BY display_url)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, display_url) AS INTEGER) AS rank, display_url, posts
FROM c ORDER BY posts DESC, display_url LIMIT 50

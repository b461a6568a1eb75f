WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}}),
c AS (SELECT p.user_id, l.sentiment, count(*) AS n FROM p JOIN l USING (tweet_id)
      WHERE p.user_id IS NOT NULL AND l.sentiment IS NOT NULL GROUP BY ALL)
SELECT user_id, sentiment, posts FROM (
  SELECT user_id, sentiment, sum(n) OVER (PARTITION BY user_id) AS posts,
         row_number() OVER (PARTITION BY user_id ORDER BY n DESC, sentiment ASC) AS rn FROM c)
WHERE rn = 1

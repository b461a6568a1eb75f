WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}}),
r AS (SELECT {{PARSE_CREATED_AT}} AS t, l.sentiment FROM p JOIN l USING (tweet_id))
SELECT grain, bucket, sentiment, count(*) AS posts FROM (
  SELECT 'day' AS grain, date_trunc('day', t) AS bucket, sentiment FROM r UNION ALL
  SELECT 'hour', date_trunc('hour', t), sentiment FROM r)
WHERE bucket IS NOT NULL AND sentiment IS NOT NULL GROUP BY ALL

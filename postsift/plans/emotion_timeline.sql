WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}}),
r AS (SELECT {{PARSE_CREATED_AT}} AS t, l.emotion FROM p JOIN l USING (tweet_id))
SELECT grain, bucket, emotion, count(*) AS posts FROM (
  SELECT 'day' AS grain, date_trunc('day', t) AS bucket, emotion FROM r UNION ALL
  SELECT 'hour', date_trunc('hour', t), emotion FROM r)
WHERE bucket IS NOT NULL AND emotion IS NOT NULL GROUP BY ALL

WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}})
SELECT count(*) AS posts,
       avg(CASE l.sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END)::DOUBLE AS mean_score
FROM p JOIN l USING (tweet_id) WHERE l.sentiment IS NOT NULL

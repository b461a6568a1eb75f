WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}})
SELECT count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM p JOIN l USING (tweet_id)

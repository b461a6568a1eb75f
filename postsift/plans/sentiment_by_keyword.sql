WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}}),
r AS (SELECT p.search_query, {{PARSE_CREATED_AT}} AS t, l.sentiment FROM p JOIN l USING (tweet_id)
      WHERE p.search_query IN (SELECT search_query FROM keyword_runs WHERE format = 'flat' AND keyword IS NOT NULL))
SELECT search_query, CAST(t AS DATE) AS day, sentiment, count(*) AS posts
FROM r WHERE t IS NOT NULL AND sentiment IS NOT NULL GROUP BY ALL

-- Positive share of labelled post rows per run, via the saved daily dataset.
WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}}),
daily AS (SELECT p.search_query, CAST(t AS DATE) AS day, l.sentiment, count(*) AS posts
          FROM (SELECT *, {{PARSE_CREATED_AT}} AS t FROM p) p JOIN l USING (tweet_id)
          WHERE t IS NOT NULL GROUP BY ALL)
SELECT search_query, sum(posts) AS labelled_posts,
       sum(CASE WHEN sentiment = 'positive' THEN posts ELSE 0 END) / sum(posts) AS positive_share
FROM daily GROUP BY search_query

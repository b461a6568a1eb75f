-- Clean posts of every flat run: nine projected columns, whole-row distinct.
SELECT DISTINCT e.status_id AS tweet_id, k.source, k.search_query, e.user_id, e.created_at,
       e.lang AS language, e.text, e.retweet_count, e.favorite_count AS like_count
FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'

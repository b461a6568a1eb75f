-- Mention cells unsplit, complete rows only, distinct.
SELECT DISTINCT k.source, k.search_query, e.status_id AS tweet_id,
       e.mentions_user_id AS user_id, e.mentions_screen_name AS username
FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
WHERE e.mentions_user_id IS NOT NULL AND e.mentions_screen_name IS NOT NULL AND e.status_id IS NOT NULL

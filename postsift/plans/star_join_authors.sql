WITH p AS ({{REPORT_POSTS}}), u AS ({{USERS}})
SELECT p.tweet_id, p.source, p.search_query, p.user_id, u.username, u.followers_count
FROM p LEFT JOIN u USING (user_id)

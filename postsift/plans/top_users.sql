WITH p AS ({{REPORT_POSTS}}), u AS ({{USERS}}),
c AS (SELECT * FROM u WHERE user_id IN (SELECT user_id FROM p WHERE user_id IS NOT NULL))
SELECT CAST(row_number() OVER (ORDER BY followers_count DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id, username, name, followers_count, following_count, tweet_count, listed_count
FROM c ORDER BY followers_count DESC NULLS LAST, user_id LIMIT 10

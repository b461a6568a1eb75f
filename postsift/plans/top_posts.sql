WITH p AS ({{REPORT_POSTS}}),
f AS (SELECT tweet_id, coalesce(max(like_count), 0)::BIGINT AS likes,
             coalesce(max(retweet_count), 0)::BIGINT AS retweets, min(user_id) AS author,
             min(text) AS text FROM p GROUP BY tweet_id)
SELECT CAST(row_number() OVER (ORDER BY likes DESC, retweets DESC, tweet_id) AS INTEGER) AS rank,
       tweet_id, author, likes AS like_count, retweets AS retweet_count, text
FROM f ORDER BY likes DESC, retweets DESC, tweet_id LIMIT 10

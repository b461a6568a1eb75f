SELECT tweet_id, source, search_query, user_id, created_at, language, text, retweet_count,
       CAST(NULL AS INTEGER) AS reply_count, like_count, CAST(NULL AS INTEGER) AS quote_count
FROM ({{FLAT_POSTS}})
UNION ALL
SELECT * FROM ({{API_POSTS}})

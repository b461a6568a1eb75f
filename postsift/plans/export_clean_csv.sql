-- Clean posts read back from CSV; an empty string may come back as null.
SELECT nullif(tweet_id, '') AS tweet_id, nullif(source, '') AS source, nullif(search_query, '') AS search_query,
       nullif(user_id, '') AS user_id, nullif(created_at, '') AS created_at, nullif(language, '') AS language,
       nullif(text, '') AS text, retweet_count, like_count
FROM ({{FLAT_POSTS}})

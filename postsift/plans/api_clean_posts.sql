WITH run AS (SELECT source, search_query FROM keyword_runs WHERE format = 'nested'),
posts AS (SELECT unnest(payload.data) AS p FROM api_pages)
SELECT DISTINCT p.id AS tweet_id, run.source, run.search_query, p.author_id AS user_id,
       p.created_at, p.lang AS language, p.text,
       p.public_metrics.retweet_count AS retweet_count, p.public_metrics.reply_count AS reply_count,
       p.public_metrics.like_count AS like_count, p.public_metrics.quote_count AS quote_count
FROM posts, run

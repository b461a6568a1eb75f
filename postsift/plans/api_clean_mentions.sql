WITH run AS (SELECT source, search_query FROM keyword_runs WHERE format = 'nested'),
posts AS (SELECT unnest(payload.data) AS p FROM api_pages),
m AS (SELECT p.id AS tweet_id, unnest(p.entities.mentions) AS m FROM posts)
SELECT DISTINCT run.source, run.search_query, tweet_id, m.id AS user_id, m.username AS username
FROM m, run WHERE tweet_id IS NOT NULL AND m.id IS NOT NULL AND m.username IS NOT NULL

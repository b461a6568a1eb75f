WITH run AS (SELECT source, search_query FROM keyword_runs WHERE format = 'nested'),
posts AS (SELECT unnest(payload.data) AS p FROM api_pages),
x AS (SELECT p.id AS tweet_id, unnest(p.entities.hashtags) AS x FROM posts)
SELECT DISTINCT run.source, run.search_query, tweet_id, x.tag AS tag FROM x, run

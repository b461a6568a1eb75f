WITH run AS (SELECT source, search_query FROM keyword_runs WHERE format = 'nested'),
posts AS (SELECT unnest(payload.data) AS p FROM api_pages),
c AS (SELECT p.id AS tweet_id, unnest(p.context_annotations) AS c FROM posts)
SELECT DISTINCT run.source, run.search_query, tweet_id, c.domain.name AS domain, c.entity.name AS entity
FROM c, run WHERE tweet_id IS NOT NULL AND c.domain.name IS NOT NULL AND c.entity.name IS NOT NULL

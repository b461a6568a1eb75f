WITH run AS (SELECT source, search_query FROM keyword_runs WHERE format = 'nested'),
posts AS (SELECT unnest(payload.data) AS p FROM api_pages),
a AS (SELECT p.id AS tweet_id, unnest(p.entities.annotations) AS a FROM posts)
SELECT DISTINCT run.source, run.search_query, tweet_id, a.type AS type, a.normalized_text AS annotation
FROM a, run WHERE a.probability > 0.9 AND tweet_id IS NOT NULL AND a.type IS NOT NULL
  AND a.normalized_text IS NOT NULL

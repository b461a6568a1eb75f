-- Faults between the warehouse tables of every run, as the loads leave them.
WITH runs AS (SELECT source, search_query FROM keyword_runs),
flat_posts AS ({{FLAT_POSTS}}),
posts AS (
  SELECT source, search_query, tweet_id, user_id, created_at FROM flat_posts UNION ALL
  SELECT source, search_query, tweet_id, user_id, created_at FROM ({{API_RUN_POSTS}})),
users AS (
  SELECT DISTINCT p.source, p.search_query, u.user_id FROM ({{USERS}}) u JOIN flat_posts p ON p.user_id = u.user_id UNION ALL
  SELECT source, search_query, user_id FROM ({{API_USERS}})),
flat_children AS (
  SELECT DISTINCT 'm' AS kind, tweet_id, user_id AS a, username AS b FROM ({{FLAT_MENTIONS}}) UNION ALL
  SELECT DISTINCT 'u', tweet_id, display_url, NULL FROM ({{FLAT_URLS}}) UNION ALL
  SELECT DISTINCT 'h', tweet_id, tag, NULL FROM ({{FLAT_HASHTAGS}})),
children AS (
  SELECT p.source, p.search_query, c.tweet_id FROM flat_children c
    JOIN (SELECT DISTINCT source, search_query, tweet_id FROM flat_posts) p ON p.tweet_id = c.tweet_id UNION ALL
  SELECT source, search_query, tweet_id FROM ({{API_MENTIONS}}) UNION ALL
  SELECT source, search_query, tweet_id FROM ({{API_ANNOTATIONS}}) UNION ALL
  SELECT source, search_query, tweet_id FROM ({{API_CONTEXT}}) UNION ALL
  SELECT source, search_query, tweet_id FROM ({{API_URLS}}) UNION ALL
  SELECT source, search_query, tweet_id FROM ({{API_HASHTAGS}})),
faults AS (
  SELECT source, search_query, 'repeated_post' AS "check", count(*) - count(DISTINCT tweet_id) AS n FROM posts GROUP BY ALL UNION ALL
  SELECT source, search_query, 'post_without_author', count(*) FROM posts p WHERE NOT EXISTS (
    FROM users u WHERE u.source = p.source AND u.search_query = p.search_query AND u.user_id = p.user_id) GROUP BY ALL UNION ALL
  SELECT source, search_query, 'user_without_post', count(*) FROM users u WHERE NOT EXISTS (
    FROM posts p WHERE u.source = p.source AND u.search_query = p.search_query AND u.user_id = p.user_id) GROUP BY ALL UNION ALL
  SELECT source, search_query, 'child_without_post', count(*) FROM children c WHERE NOT EXISTS (
    FROM posts p WHERE c.source = p.source AND c.search_query = p.search_query AND c.tweet_id = p.tweet_id) GROUP BY ALL UNION ALL
  SELECT source, search_query, 'post_without_time', count(*) FROM posts WHERE ({{PARSE_CREATED_AT}}) IS NULL GROUP BY ALL)
SELECT r.source, r.search_query, c."check", coalesce(f.n, 0) AS rows
FROM runs r CROSS JOIN (SELECT unnest(['repeated_post', 'post_without_author', 'user_without_post',
                                       'child_without_post', 'post_without_time']) AS "check") c
LEFT JOIN faults f ON f.source = r.source AND f.search_query = r.search_query AND f."check" = c."check"

-- Authors, posts and followers of the two stored runs, as the saved dataset author_reach gives them.
WITH written AS (
  SELECT source, search_query, user_id, count(*) AS posts FROM ({{FLAT_POSTS}}) GROUP BY ALL)
SELECT u.source, u.search_query, count(*) AS authors, coalesce(sum(w.posts), 0) AS posts,
       coalesce(sum(u.followers_count), 0) AS followers
FROM ({{FLAT_USERS}}) u LEFT JOIN written w USING (source, search_query, user_id)
WHERE u.source = 'dataset' AND u.search_query IN ('maelis', 'oren')
GROUP BY u.source, u.search_query

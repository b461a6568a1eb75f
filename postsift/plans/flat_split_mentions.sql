-- Mention cells split on single spaces, i-th id with i-th handle.
WITH cells AS (
  SELECT k.source, k.search_query, e.status_id AS tweet_id,
         string_split(e.mentions_user_id, ' ') AS ids, string_split(e.mentions_screen_name, ' ') AS names
  FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
  WHERE e.mentions_user_id IS NOT NULL AND e.mentions_screen_name IS NOT NULL
), pairs AS (
  SELECT source, search_query, tweet_id, ids[i] AS user_id, names[i] AS username
  FROM (SELECT *, unnest(range(1, least(len(ids), len(names)) + 1)) AS i FROM cells)
)
SELECT DISTINCT source, search_query, tweet_id, user_id, username FROM pairs
WHERE user_id <> '' AND username <> ''

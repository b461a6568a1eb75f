-- Opening posts with the number, depth, authors and sentiment of all replies below them.
WITH RECURSIVE answers AS (
  SELECT status_id AS id, min(reply_to_status_id) AS up FROM export_rows
  GROUP BY status_id HAVING min(reply_to_status_id) IS NOT NULL),
thread(id, root, depth) AS (
  SELECT id, up, 1 FROM answers WHERE up NOT IN (SELECT id FROM answers)
  UNION ALL
  SELECT a.id, t.root, t.depth + 1 FROM answers a JOIN thread t ON a.up = t.id),
people AS (
  SELECT t.root, count(DISTINCT e.user_id) AS authors
  FROM thread t JOIN export_rows e ON e.status_id = t.id GROUP BY t.root)
SELECT t.root, count(*) AS replies, max(t.depth) AS depth, any_value(p.authors) AS authors,
       count(*) FILTER (WHERE l.sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE l.sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE l.sentiment = 'negative') AS negative
FROM thread t JOIN people p USING (root) LEFT JOIN ({{CURRENT_LABELS}}) l ON l.tweet_id = t.id
GROUP BY t.root

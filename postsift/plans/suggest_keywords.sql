-- Hashtags and mentioned handles as keywords: posts containing each, and those no configured keyword covers.
WITH texts AS (SELECT DISTINCT status_id, text FROM export_rows WHERE text IS NOT NULL),
candidates AS (
  SELECT DISTINCT keyword FROM (
    SELECT unnest(string_split(hashtags, ' ')) AS keyword FROM export_rows
    UNION ALL SELECT unnest(string_split(mentions_screen_name, ' ')) FROM export_rows)
  WHERE keyword <> ''),
covered AS (
  SELECT DISTINCT status_id FROM texts JOIN keyword_runs k
  ON k.source = 'dataset' AND k.keyword IS NOT NULL AND contains(text, k.keyword))
SELECT c.keyword, count(DISTINCT t.status_id) AS posts,
       count(DISTINCT t.status_id) FILTER (WHERE t.status_id NOT IN (SELECT status_id FROM covered)) AS new_posts
FROM candidates c LEFT JOIN texts t ON contains(t.text, c.keyword)
GROUP BY c.keyword

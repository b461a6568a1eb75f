WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}}), r AS (SELECT l.* FROM p JOIN l USING (tweet_id))
SELECT task, label, count(*) AS posts FROM (
  SELECT 'sentiment' AS task, sentiment AS label FROM r UNION ALL
  SELECT 'emotion', emotion FROM r UNION ALL
  SELECT 'topic', topic FROM r UNION ALL
  SELECT 'entity', entity FROM r)
WHERE label IS NOT NULL GROUP BY task, label

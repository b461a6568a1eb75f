WITH p AS ({{REPORT_POSTS}}), u AS ({{USERS}})
SELECT * FROM u WHERE user_id IN (
  SELECT user_id FROM p WHERE source = 'dataset' AND search_query = 'maelis' AND user_id IS NOT NULL)

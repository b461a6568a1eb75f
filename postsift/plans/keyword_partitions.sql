SELECT DISTINCT k.keyword, k.search_query, e.status_id AS tweet_id
FROM export_rows e JOIN keyword_runs k
  ON k.format = 'flat' AND k.source = 'dataset' AND k.keyword IS NOT NULL
 AND e.text IS NOT NULL AND strpos(e.text, k.keyword) > 0

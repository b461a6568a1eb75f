SELECT DISTINCT k.source, k.search_query, e.status_id AS tweet_id, e.urls_url AS display_url
FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
WHERE e.urls_url IS NOT NULL

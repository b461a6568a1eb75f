WITH k AS (SELECT DISTINCT keyword FROM keyword_runs
           WHERE format = 'flat' AND source = 'dataset' AND keyword IS NOT NULL)
SELECT k.keyword, count(DISTINCT e.status_id) AS posts
FROM k LEFT JOIN export_rows e ON e.text IS NOT NULL AND strpos(e.text, k.keyword) > 0
GROUP BY k.keyword

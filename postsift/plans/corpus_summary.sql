WITH p AS ({{REPORT_POSTS}})
SELECT count(*) AS posts, min(t) AS first_at, max(t) AS last_at
FROM (SELECT {{PARSE_CREATED_AT}} AS t FROM p)

WITH p AS ({{REPORT_POSTS}}), t AS (SELECT {{PARSE_CREATED_AT}} AS t FROM p)
SELECT CAST(t AS DATE) AS day, count(*) AS posts FROM t WHERE t IS NOT NULL GROUP BY 1

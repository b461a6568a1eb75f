WITH p AS ({{REPORT_POSTS}}), t AS (SELECT {{PARSE_CREATED_AT}} AS t FROM p)
SELECT date_trunc('hour', t) AS hour, count(*) AS posts FROM t WHERE t IS NOT NULL GROUP BY 1

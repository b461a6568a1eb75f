WITH t AS (SELECT status_id, date_trunc('hour', {{PARSE_CREATED_AT}}) AS hour FROM export_rows)
SELECT hour, count(DISTINCT status_id) AS posts FROM t WHERE hour IS NOT NULL GROUP BY hour

WITH r AS (SELECT *, {{PARSE_CREATED_AT}} AS t FROM export_rows)
SELECT 'missing_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL OR trim(user_id, ' ') = '') AS rows FROM r UNION ALL
SELECT 'missing_text', count(*) FILTER (WHERE text IS NULL) FROM r UNION ALL
SELECT 'bad_created_at', count(*) FILTER (WHERE created_at IS NULL OR t IS NULL) FROM r UNION ALL
SELECT 'missing_language', count(*) FILTER (WHERE lang IS NULL) FROM r

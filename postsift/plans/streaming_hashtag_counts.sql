WITH t AS (SELECT status_id, unnest(string_split(hashtags, ' ')) AS tag FROM export_rows WHERE hashtags IS NOT NULL)
SELECT tag, count(DISTINCT status_id) AS posts FROM t WHERE tag <> '' GROUP BY tag

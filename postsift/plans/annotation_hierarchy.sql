WITH a AS ({{API_ANNOTATIONS}})
SELECT type, annotation, 0 AS level, count(*) AS n FROM a GROUP BY type, annotation UNION ALL
SELECT type, NULL, 1, count(*) FROM a GROUP BY type UNION ALL
SELECT NULL, NULL, 2, count(*) FROM a

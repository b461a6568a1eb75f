WITH a AS ({{API_CONTEXT}})
SELECT domain, entity, 0 AS level, count(*) AS n FROM a GROUP BY domain, entity UNION ALL
SELECT domain, NULL, 1, count(*) FROM a GROUP BY domain UNION ALL
SELECT NULL, NULL, 2, count(*) FROM a

WITH p AS ({{REPORT_POSTS}}), u AS ({{USERS}}),
s AS (SELECT * FROM (SELECT *, {{PARSE_CREATED_AT}} AS t FROM p)
      WHERE language IN ('en') AND t >= TIMESTAMP '2019-04-14 00:00:00' AND t < TIMESTAMP '2019-04-21 00:00:00')
SELECT 'posts' AS "table", count(*) AS rows FROM s UNION ALL
SELECT 'users', count(*) FROM u WHERE user_id IN (SELECT user_id FROM s) UNION ALL
SELECT 'mentions', count(*) FROM (SELECT DISTINCT tweet_id, user_id, username FROM ({{FLAT_MENTIONS}})
                                  WHERE tweet_id IN (SELECT tweet_id FROM s)) UNION ALL
SELECT 'urls', count(*) FROM (SELECT DISTINCT tweet_id, display_url FROM ({{FLAT_URLS}})
                              WHERE tweet_id IN (SELECT tweet_id FROM s)) UNION ALL
SELECT 'hashtags', count(*) FROM (SELECT DISTINCT tweet_id, tag FROM ({{FLAT_HASHTAGS}})
                                  WHERE tweet_id IN (SELECT tweet_id FROM s))

WITH p AS ({{REPORT_POSTS}}),
f AS (SELECT tweet_id, coalesce(max(like_count), 0)::BIGINT AS likes, min(user_id) AS author
      FROM p GROUP BY tweet_id HAVING min(user_id) IS NOT NULL),
s AS (SELECT DISTINCT tweet_id, user_id AS mentioned FROM ({{SPLIT_MENTIONS}})),
e AS (SELECT f.author, s.mentioned, sum(f.likes)::BIGINT AS likes, count(*) AS posts
      FROM s JOIN f USING (tweet_id) GROUP BY ALL)
SELECT author, mentioned, likes, posts FROM e ORDER BY likes DESC, author, mentioned LIMIT 100

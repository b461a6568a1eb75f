WITH p AS ({{REPORT_POSTS}}), l AS ({{CURRENT_LABELS}}),
c AS (SELECT p.user_id, l.sentiment, count(*) AS n FROM p JOIN l USING (tweet_id)
      WHERE p.user_id IS NOT NULL AND l.sentiment IS NOT NULL GROUP BY ALL),
d AS (SELECT user_id, sentiment FROM (
  SELECT user_id, sentiment, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, sentiment ASC) AS rn FROM c)
  WHERE rn = 1),
u AS ({{USERS}})
SELECT d.sentiment, count(*) AS users, avg(followers_count)::DOUBLE AS avg_followers,
       avg(following_count)::DOUBLE AS avg_following, avg(tweet_count)::DOUBLE AS avg_tweet_count,
       avg(listed_count)::DOUBLE AS avg_listed
FROM d JOIN u USING (user_id) GROUP BY d.sentiment

WITH run AS (SELECT source, search_query FROM keyword_runs WHERE format = 'nested'),
u AS (SELECT unnest(payload.includes.users) AS u FROM api_pages),
snap AS (
  SELECT u.id AS user_id, u.name, u.username, u.description, u.location,
         u.public_metrics.followers_count AS followers_count,
         u.public_metrics.following_count AS following_count,
         u.public_metrics.tweet_count AS tweet_count,
         u.public_metrics.listed_count AS listed_count
  FROM u)
SELECT run.source, run.search_query, user_id, name, username, description, followers_count,
       following_count, tweet_count, listed_count, location
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tweet_count DESC NULLS LAST,
        followers_count DESC NULLS LAST, name NULLS LAST, username NULLS LAST,
        description NULLS LAST, location NULLS LAST, following_count NULLS LAST,
        listed_count NULLS LAST) AS rn
      FROM snap WHERE user_id IS NOT NULL AND tweet_count IS NOT NULL) s, run
WHERE rn = 1

-- One user per id over all flat runs together.
SELECT user_id, name, username, coalesce(description, '') AS description,
       followers_count, following_count, tweet_count, listed_count
FROM (
  SELECT e.user_id, e.name, e.screen_name AS username, e.description,
         e.followers_count, e.friends_count AS following_count, e.statuses_count AS tweet_count,
         e.listed_count,
         row_number() OVER (PARTITION BY e.user_id
           ORDER BY e.statuses_count DESC NULLS LAST, e.followers_count DESC NULLS LAST,
                    e.name ASC NULLS LAST, e.screen_name ASC NULLS LAST, e.description ASC NULLS LAST,
                    e.friends_count ASC NULLS LAST, e.listed_count ASC NULLS LAST) AS rn
  FROM export_rows e
  WHERE e.stream IN (SELECT stream FROM keyword_runs WHERE format = 'flat')
    AND e.user_id IS NOT NULL AND e.statuses_count IS NOT NULL
) WHERE rn = 1

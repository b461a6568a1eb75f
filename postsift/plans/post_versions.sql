SELECT status_id,
       count(DISTINCT (coalesce(CAST(retweet_count AS VARCHAR), '<null>') || '|' || coalesce(CAST(favorite_count AS VARCHAR), '<null>'))) AS versions,
       count(*) AS landings, min(favorite_count) AS min_likes, max(favorite_count) AS max_likes
FROM export_rows GROUP BY status_id
HAVING versions >= 2

WITH r AS (SELECT DISTINCT edit_history_tweet_ids[1] AS chain_id, id, text,
                  len(edit_history_tweet_ids) AS history FROM search_records)
SELECT chain_id, id, text, versions FROM (
  SELECT chain_id, id, text, count(DISTINCT id) OVER (PARTITION BY chain_id) AS versions,
         row_number() OVER (PARTITION BY chain_id ORDER BY history DESC, id, text) AS rn FROM r)
WHERE rn = 1

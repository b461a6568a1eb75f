WITH k AS (SELECT stream, keyword FROM keyword_runs WHERE format = 'flat' AND keyword IS NOT NULL),
r AS (SELECT k.stream, e.status_id, e.user_id FROM export_rows e JOIN k ON contains(e.text, k.keyword)),
p AS (SELECT DISTINCT stream, status_id AS id FROM r),
u AS (SELECT DISTINCT stream, user_id AS id FROM r WHERE user_id IS NOT NULL)
SELECT a.stream AS stream_a, b.stream AS stream_b,
  (SELECT count(*) FROM p WHERE stream = a.stream) AS posts_a,
  (SELECT count(*) FROM p WHERE stream = b.stream) AS posts_b,
  (SELECT count(*) FROM p x JOIN p y USING (id) WHERE x.stream = a.stream AND y.stream = b.stream) AS shared_posts,
  (SELECT count(*) FROM u WHERE stream = a.stream) AS authors_a,
  (SELECT count(*) FROM u WHERE stream = b.stream) AS authors_b,
  (SELECT count(*) FROM u x JOIN u y USING (id) WHERE x.stream = a.stream AND y.stream = b.stream) AS shared_authors
FROM k a JOIN k b ON a.stream < b.stream

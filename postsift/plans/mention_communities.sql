-- Connected components of the undirected mention network (author -> mentioned user,
-- author = smallest non-null user_id of a post's rows, self-loops dropped):
-- each node with the smallest id it can reach, and the component's size.
WITH RECURSIVE p AS ({{REPORT_POSTS}}),
authors AS (SELECT tweet_id, min(user_id) AS src FROM p GROUP BY tweet_id HAVING min(user_id) IS NOT NULL),
pairs AS (SELECT DISTINCT tweet_id, user_id AS dst FROM ({{SPLIT_MENTIONS}})),
edges AS (SELECT DISTINCT a.src, s.dst FROM pairs s JOIN authors a USING (tweet_id) WHERE a.src <> s.dst),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(node, other) AS (
  SELECT DISTINCT a, a FROM und
  UNION
  SELECT r.node, u.b FROM reach r JOIN und u ON r.other = u.a),
comp AS (SELECT node AS user_id, min(other) AS component FROM reach GROUP BY node)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp

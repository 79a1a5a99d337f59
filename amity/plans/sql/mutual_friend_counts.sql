-- Number of common friends per edge, zero included.
WITH listed AS (
  SELECT DISTINCT user_id AS u, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id),
edges AS (SELECT a.u AS user_a, a.f AS user_b FROM listed a JOIN listed b ON a.u = b.f AND a.f = b.u
          WHERE a.u < a.f),
partners AS (SELECT user_a AS x, user_b AS y FROM edges UNION ALL SELECT user_b, user_a FROM edges),
common AS (SELECT e.user_a, e.user_b, p.y AS third
           FROM edges e JOIN partners p ON p.x = e.user_a
           JOIN partners q ON q.x = e.user_b AND q.y = p.y)
SELECT e.user_a, e.user_b, CAST(count(c.third) AS BIGINT) AS n_mutual
FROM edges e LEFT JOIN common c ON c.user_a = e.user_a AND c.user_b = e.user_b
GROUP BY e.user_a, e.user_b

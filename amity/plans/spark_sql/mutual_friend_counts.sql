-- Common-friend counts per edge, by triangle listing on degree-oriented edges.
WITH listed AS (
  SELECT user_id AS u, f FROM friend_lists LATERAL VIEW explode(friends) t AS f
  WHERE f IS NOT NULL AND f <> user_id),
pairs AS (
  SELECT least(u, f) AS user_a, greatest(u, f) AS user_b,
         max(CAST(u < f AS INT)) AS from_a, min(CAST(u < f AS INT)) AS not_from_b
  FROM listed GROUP BY least(u, f), greatest(u, f)),
edges AS (SELECT user_a, user_b FROM pairs WHERE from_a = 1 AND not_from_b = 0),
ends AS (SELECT user_a AS u FROM edges UNION ALL SELECT user_b FROM edges),
degree AS (SELECT u, count(*) AS d FROM ends GROUP BY u),
degrees AS (
  SELECT e.user_a, e.user_b, da.d AS deg_a, db.d AS deg_b
  FROM edges e JOIN degree da ON da.u = e.user_a JOIN degree db ON db.u = e.user_b),
oriented AS (
  SELECT CASE WHEN deg_a < deg_b OR (deg_a = deg_b AND user_a < user_b) THEN user_a ELSE user_b END
           AS src,
         CASE WHEN deg_a < deg_b OR (deg_a = deg_b AND user_a < user_b) THEN user_b ELSE user_a END
           AS dst
  FROM degrees),
wedges AS (
  SELECT x.src AS apex, x.dst AS user_a, y.dst AS user_b
  FROM oriented x JOIN oriented y ON x.src = y.src AND x.dst < y.dst),
triangles AS (SELECT w.* FROM wedges w LEFT SEMI JOIN edges e
              ON e.user_a = w.user_a AND e.user_b = w.user_b),
credits AS (
  SELECT user_a, user_b FROM triangles
  UNION ALL SELECT least(apex, user_a), greatest(apex, user_a) FROM triangles
  UNION ALL SELECT least(apex, user_b), greatest(apex, user_b) FROM triangles),
counts AS (SELECT user_a, user_b, count(*) AS n FROM credits GROUP BY user_a, user_b)
SELECT e.user_a, e.user_b, CAST(coalesce(c.n, 0) AS BIGINT) AS n_mutual
FROM edges e LEFT JOIN counts c ON c.user_a = e.user_a AND c.user_b = e.user_b

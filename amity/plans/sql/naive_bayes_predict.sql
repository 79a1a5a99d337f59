-- Multinomial naive Bayes (smoothing 1, unsmoothed prior) on complete rows, argmax per test row.
WITH kept AS (
  SELECT * FROM glass_samples
  WHERE ri IS NOT NULL AND na IS NOT NULL AND mg IS NOT NULL AND al IS NOT NULL AND si IS NOT NULL
    AND k IS NOT NULL AND ca IS NOT NULL AND ba IS NOT NULL AND fe IS NOT NULL),
split AS (
  SELECT *, ('0x' || substr(md5('24:' || CAST(sample_id AS VARCHAR)), 1, 8))::UBIGINT < 2576980377
              AS in_train
  FROM kept),
sums AS (
  SELECT glass_type, count(*) AS n, sum(ri) AS ri, sum(na) AS na, sum(mg) AS mg, sum(al) AS al,
         sum(si) AS si, sum(k) AS k, sum(ca) AS ca, sum(ba) AS ba, sum(fe) AS fe
  FROM split WHERE in_train GROUP BY glass_type),
mass AS (
  SELECT *, ln(n / (SELECT sum(n) FROM sums)) AS prior,
         ri + na + mg + al + si + k + ca + ba + fe AS total FROM sums),
weights AS (
  SELECT glass_type, prior,
         ln((ri + 1.0) / (total + 9.0)) AS w_ri, ln((na + 1.0) / (total + 9.0)) AS w_na,
         ln((mg + 1.0) / (total + 9.0)) AS w_mg, ln((al + 1.0) / (total + 9.0)) AS w_al,
         ln((si + 1.0) / (total + 9.0)) AS w_si, ln((k + 1.0) / (total + 9.0)) AS w_k,
         ln((ca + 1.0) / (total + 9.0)) AS w_ca, ln((ba + 1.0) / (total + 9.0)) AS w_ba,
         ln((fe + 1.0) / (total + 9.0)) AS w_fe
  FROM mass),
scores AS (
  SELECT s.sample_id, w.glass_type,
         w.prior + s.ri * w.w_ri + s.na * w.w_na + s.mg * w.w_mg + s.al * w.w_al + s.si * w.w_si
           + s.k * w.w_k + s.ca * w.w_ca + s.ba * w.w_ba + s.fe * w.w_fe AS score
  FROM split s, weights w WHERE NOT s.in_train),
best AS (
  SELECT sample_id, glass_type FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, glass_type) AS r
    FROM scores) WHERE r = 1)
SELECT s.sample_id, s.in_train, s.glass_type, CAST(b.glass_type AS INTEGER) AS prediction
FROM split s LEFT JOIN best b ON b.sample_id = s.sample_id

-- Business ids with several directory rows, and their distinct versions.
SELECT business_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (full_address, coalesce(categories, chr(0) || 'null'))) AS BIGINT) AS n_versions
FROM businesses GROUP BY business_id HAVING count(*) > 1

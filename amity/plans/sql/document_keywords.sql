WITH found AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(line, '[\p{L}\p{Nd}]+'))) AS word FROM text_lines
), counts AS (
    SELECT doc_id, word, count(*) AS n FROM found GROUP BY ALL
), spread AS (
    SELECT word, count(*) AS n_docs FROM counts GROUP BY ALL
), scored AS (
    SELECT doc_id, word, n, n_docs,
           round(n * ln((SELECT count(DISTINCT doc_id) FROM counts) / n_docs), 6) AS score
    FROM counts JOIN spread USING (word)
    WHERE n_docs < (SELECT count(DISTINCT doc_id) FROM counts)
)
SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10

-- The ten most frequent words, ties cut by the word.
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE line IS NOT NULL)
WHERE word <> ''
GROUP BY word ORDER BY n DESC, word LIMIT 10

-- Occurrences of every non-empty piece of the lines split at U+0020.
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE line IS NOT NULL)
WHERE word <> ''
GROUP BY word

-- Words ranked by count (rank = 1 + number of greater counts), rank <= 5.
WITH wc AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE line IS NOT NULL)
  WHERE word <> '' GROUP BY word),
ranked AS (SELECT word, n, rank() OVER (ORDER BY n DESC) AS rank FROM wc)
SELECT word, CAST(n AS BIGINT) AS n, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5

-- Messages carrying #launch as a whole hashtag (any case), counted once per message.
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM tweet_records),
valid AS (SELECT * FROM r WHERE json_valid(value)),
objects AS (SELECT * FROM valid WHERE json_type(value) = 'OBJECT'),
messages AS (SELECT value->>'$.text' AS text FROM objects
             WHERE json_type(value, '$.text') = 'VARCHAR'),
tagged AS (SELECT list_transform(regexp_extract_all(text, '#[\p{L}\p{Nd}_]+'), lambda x: lower(x))
                  AS tags FROM messages)
SELECT '#launch' AS term, CAST(count(*) FILTER (WHERE list_contains(tags, '#launch')) AS BIGINT)
         AS n_messages
FROM tagged

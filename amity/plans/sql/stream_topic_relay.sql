-- Decoded records whose text carries #launch as a whole hashtag (any case), value unchanged.
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM tweet_records),
valid AS (SELECT * FROM r WHERE json_valid(value)),
objects AS (SELECT * FROM valid WHERE json_type(value) = 'OBJECT'),
messages AS (SELECT kafka_partition, kafka_offset, value, value->>'$.text' AS text
             FROM objects WHERE json_type(value, '$.text') = 'VARCHAR'),
tagged AS (SELECT *, list_transform(regexp_extract_all(text, '#[\p{L}\p{Nd}_]+'), lambda x: lower(x))
                     AS tags FROM messages)
SELECT kafka_partition, kafka_offset, value FROM tagged WHERE list_contains(tags, '#launch')

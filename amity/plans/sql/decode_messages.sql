-- Records (one per position) whose payload is a JSON object with a string text.
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM tweet_records),
valid AS (SELECT * FROM r WHERE json_valid(value)),
objects AS (SELECT * FROM valid WHERE json_type(value) = 'OBJECT'),
typed AS (SELECT *, json_type(value, '$.text') AS text_type, json_type(value, '$.id') AS id_type
          FROM objects)
SELECT kafka_partition, kafka_offset,
       CASE WHEN id_type IN ('BIGINT', 'UBIGINT', 'INTEGER', 'SMALLINT', 'TINYINT')
            THEN TRY_CAST(value->>'$.id' AS BIGINT) END AS message_id,
       value->>'$.text' AS text
FROM typed WHERE text_type = 'VARCHAR'

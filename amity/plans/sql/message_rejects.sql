-- Records (one per position) that do not decode, with the reason.
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM tweet_records),
valid AS (SELECT * FROM r WHERE json_valid(value)),
objects AS (SELECT * FROM valid WHERE json_type(value) = 'OBJECT'),
typed AS (SELECT kafka_partition, kafka_offset, json_type(value, '$.text') AS text_type
          FROM objects)
SELECT r.kafka_partition, r.kafka_offset, r.value,
       CASE WHEN t.kafka_offset IS NULL THEN 'malformed'
            WHEN t.text_type = 'NULL' THEN 'null_text'
            ELSE 'missing_text' END AS reason
FROM r LEFT JOIN typed t
  ON t.kafka_partition = r.kafka_partition AND t.kafka_offset = r.kafka_offset
WHERE t.text_type IS DISTINCT FROM 'VARCHAR'

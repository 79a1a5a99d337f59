-- Training flag: first 32 bits of md5('24:' || sample_id) below 0.6 * 2^32.
SELECT sample_id,
       ('0x' || substr(md5('24:' || CAST(sample_id AS VARCHAR)), 1, 8))::UBIGINT < 2576980377
         AS in_train
FROM glass_samples

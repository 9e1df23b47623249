-- Behavior lines from the files and from the topic, typed, with the reason for rejecting them if there is one.
WITH texts AS (
    SELECT 'file' AS origin, line_id, NULL AS partition_no, NULL AS offset_no, arrived_at, line_text FROM behavior_lines
    UNION ALL
    SELECT 'topic', message_id, partition_no, offset_no, arrived_at, try(decode(payload)) FROM behavior_messages
), typed AS (
    SELECT *, string_split(line_text, ',') AS f,
        try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(f[2], '^[+-]?[0-9]+$') AS BIGINT) AS item_id,
        try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS category_id,
        f[4] AS behavior,
        try_cast(regexp_extract(f[5], '^[+-]?[0-9]+$') AS BIGINT) AS t
    FROM texts
)
SELECT * EXCLUDE (f),
    CASE
        WHEN line_text IS NULL THEN 'not_text'
        WHEN line_text = '' THEN 'empty'
        WHEN len(f) < 5 THEN 'too_few_fields'
        WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR t IS NULL THEN 'bad_number'
        WHEN t NOT BETWEEN 946684800 AND 4102444799 THEN 'bad_time'
    END AS reason
FROM typed

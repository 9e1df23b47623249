WITH sent AS (
    SELECT hex(encode(line_text)) AS payload_hex, count(*) AS n FROM behavior_lines GROUP BY ALL
), received AS (
    SELECT hex(payload) AS payload_hex, count(*) AS n FROM behavior_messages WHERE payload IS NOT NULL GROUP BY ALL
)
SELECT payload_hex, coalesce(sent.n, 0) AS line_count, coalesce(received.n, 0) AS message_count,
    CASE WHEN line_count = 0 THEN 'foreign' WHEN message_count < line_count THEN 'lost' ELSE 'doubled' END AS finding
FROM sent FULL JOIN received USING (payload_hex)
WHERE sent.n IS DISTINCT FROM received.n

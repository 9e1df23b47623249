-- The record that each page gets when equal payloads are stored once, under the largest id.
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, first_bit, 5))::INT] FOR first_bit IN range(1, 161, 5)], ''
    ) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM digested

-- Web server log lines, typed, with the reason for rejecting them if there is one.
WITH typed AS (
    SELECT *, string_split(rtrim(line_text, ' '), ' ') AS f,
        regexp_extract(f[4], '^[0-9]{2}/[0-9]{2}/20[0-9]{2}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') AS clock,
        epoch_ms(try_strptime(clock, '%d/%m/%Y:%H:%M:%S')) // 1000 AS t
    FROM access_lines
)
SELECT line_id, arrived_at, line_text, f[1] AS ip, f[2] AS user_id, t, f[6] AS method, f[7] AS url,
    CASE
        WHEN line_text = '' THEN 'empty'
        WHEN len(f) < 7 THEN 'too_few_fields'
        WHEN t IS NULL THEN 'bad_time'
    END AS reason
FROM typed

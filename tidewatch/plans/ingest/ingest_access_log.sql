SELECT line_id, ip, user_id, epoch_ms(t * 1000) AS ts, method, url
FROM ${parsed_access}
WHERE reason IS NULL

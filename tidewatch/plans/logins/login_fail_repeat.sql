SELECT user_id, event_id, ip, epoch_ms(t) AS ts, count(*) OVER (PARTITION BY user_id) AS fail_count
FROM ${valid_logins}
WHERE event_type = 'fail'
QUALIFY fail_count >= 2 AND row_number() OVER (PARTITION BY user_id ORDER BY t, event_id) = 1

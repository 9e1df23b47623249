WITH failures AS (
    SELECT *, 2000 + min(t) OVER (PARTITION BY user_id ORDER BY t RANGE 2000 PRECEDING) AS flush_t
    FROM ${valid_logins}
    WHERE event_type = 'fail'
)
SELECT user_id, epoch_ms(flush_t) AS flush_ts, event_id, ip, epoch_ms(t) AS ts,
    count(*) OVER (PARTITION BY user_id, flush_t) AS fail_count
FROM failures
QUALIFY fail_count >= 2 AND row_number() OVER (PARTITION BY user_id, flush_t ORDER BY t, event_id) = 1

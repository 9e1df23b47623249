WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, event_id) AS place
    FROM ${valid_logins}
    WHERE event_type IN ('success', 'fail')
), successes AS (
    SELECT *, place - 1 - lag(place, 1, 0) OVER (PARTITION BY user_id ORDER BY place) AS fail_count,
        CASE WHEN ip IS NOT NULL THEN place = min(place) OVER (PARTITION BY user_id, ip) END AS new_ip
    FROM attempts
    WHERE event_type = 'success'
)
SELECT s.event_id, s.user_id, epoch_ms(s.t) AS ts, s.ip, fail_count, epoch_ms(first_fail.t) AS first_fail_ts, new_ip
FROM successes AS s
JOIN attempts AS first_fail ON first_fail.user_id = s.user_id AND first_fail.place = s.place - fail_count
JOIN attempts AS last_fail ON last_fail.user_id = s.user_id AND last_fail.place = s.place - 1
WHERE fail_count >= 3 AND s.t - last_fail.t < 900000

WITH logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, event_id) AS place FROM ${valid_logins}
), failures AS (
    SELECT * FROM logins WHERE event_type = 'fail'
)
SELECT a.event_id, a.user_id, epoch_ms(a.t) AS first_ts, a.ip AS first_ip, b.ip AS second_ip, b.event_type
FROM failures AS a
JOIN failures AS b ON b.user_id = a.user_id AND b.place = a.place + 1
ASOF JOIN failures AS c ON c.user_id = b.user_id AND b.place < c.place
WHERE c.t - a.t < 2000

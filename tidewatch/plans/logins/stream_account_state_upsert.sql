WITH attempts AS (
    SELECT * FROM ${valid_logins} WHERE event_type IN ('success', 'fail')
), last_success AS (
    SELECT * FROM attempts
    WHERE event_type = 'success'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t DESC, event_id DESC) = 1
)
SELECT user_id, epoch_ms(s.t) AS last_success_ts, s.ip AS last_success_ip,
    count(*) FILTER (a.event_type = 'fail') AS fail_count,
    count(*) FILTER (s.t IS NULL OR (a.t, a.event_id) > (s.t, s.event_id)) AS fails_since_success
FROM attempts AS a LEFT JOIN last_success AS s USING (user_id)
GROUP BY user_id, s.t, s.ip

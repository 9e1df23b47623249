-- Walks through each user's attempts one at a time, carrying the counter and the latest lock.
WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, event_id) AS place
    FROM ${valid_logins}
    WHERE event_type IN ('success', 'fail')
), walk (user_id, place, counter, lock_id, unlock_t, blocked_type) AS (
    SELECT DISTINCT user_id, 0::BIGINT, 0, NULL::BIGINT, 0::BIGINT, NULL::VARCHAR FROM attempts
    UNION ALL
    SELECT a.user_id, a.place,
        CASE WHEN t >= unlock_t AND event_type = 'fail' THEN (counter + 1) % 3 ELSE 0 END,
        CASE WHEN counter = 2 AND event_type = 'fail' THEN event_id ELSE lock_id END,
        CASE WHEN counter = 2 AND event_type = 'fail' THEN t + 900000 ELSE unlock_t END,
        CASE WHEN t < unlock_t THEN event_type END
    FROM walk JOIN attempts AS a ON a.user_id = walk.user_id AND a.place = walk.place + 1
)
SELECT lock_id AS event_id, user_id, epoch_ms(unlock_t - 900000) AS locked_ts, epoch_ms(unlock_t) AS unlock_ts,
    count(*) FILTER (blocked_type = 'fail') AS blocked_fails,
    count(*) FILTER (blocked_type = 'success') AS blocked_successes
FROM walk
WHERE lock_id IS NOT NULL
GROUP BY lock_id, user_id, unlock_t

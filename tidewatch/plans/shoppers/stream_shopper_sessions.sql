WITH actions AS (
    SELECT * FROM ${valid_actions} WHERE user_id IS NOT NULL
), starts AS (
    SELECT user_id, t AS first_t
    FROM actions
    QUALIFY coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800, true)
)
SELECT actions.user_id, epoch_ms(first_t * 1000) AS first_ts, epoch_ms(max(t) * 1000) AS last_ts,
    count(*) AS event_count, count(*) FILTER (behavior = 'pv') AS view_count,
    count(*) FILTER (behavior = 'buy') AS buy_count
FROM actions ASOF JOIN starts ON actions.user_id = starts.user_id AND t >= first_t
GROUP BY actions.user_id, first_t

WITH actions AS (
    SELECT *, epoch_ms(t * 1000) AS ts FROM ${valid_actions}
), periods AS (
    SELECT 'hour' AS level, strftime(ts, '%Y-%m-%d %H') AS period, * FROM actions
    UNION ALL
    SELECT 'day', strftime(ts, '%Y-%m-%d'), * FROM actions
    UNION ALL
    SELECT 'all', 'all', * FROM actions
)
SELECT level, period,
    count(*) FILTER (behavior = 'pv') AS view_count, count(*) FILTER (behavior = 'cart') AS cart_count,
    count(*) FILTER (behavior = 'fav') AS fav_count, count(*) FILTER (behavior = 'buy') AS buy_count,
    count(DISTINCT user_id) AS visitor_count
FROM periods
GROUP BY level, period

WITH feeds AS (
    SELECT 'behavior_lines' AS source, arrived_at, line_id AS row_id, t * 1000 AS ms
    FROM ${parsed_behavior}
    WHERE origin = 'file' AND reason IS NULL
    UNION ALL
    SELECT 'login_events', arrived_at, event_id, event_time
    FROM login_events
    WHERE event_time BETWEEN 946684800000 AND 4102444799999
    UNION ALL
    SELECT 'order_events', arrived_at, event_id, event_time * 1000
    FROM order_events
    WHERE event_time BETWEEN 946684800 AND 4102444799
), lags AS (
    SELECT *, max(ms) OVER (PARTITION BY source ORDER BY arrived_at, row_id) - ms AS lag_ms FROM feeds
)
SELECT source, date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS arrival_hour, count(*) AS row_count,
    count(*) FILTER (lag_ms > 0) AS out_of_order_count, max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY source, arrival_hour

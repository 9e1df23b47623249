WITH waits AS (
    SELECT *, (t // 300 + step) * 300 AS snapshot_t FROM ${payment_delays}, range(4) AS steps(step)
)
SELECT epoch_ms(snapshot_t * 1000) AS snapshot_ts, count(*) AS open_creates, count(DISTINCT order_id) AS open_orders,
    snapshot_t - min(t) AS oldest_wait_seconds
FROM waits
WHERE snapshot_t >= t AND snapshot_t < t + least(coalesce(delay, 900), 900)
GROUP BY snapshot_t

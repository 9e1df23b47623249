SELECT event_id, order_id, epoch_ms(t * 1000) AS created_ts, epoch_ms((t + 900) * 1000) AS deadline,
    CASE WHEN delay < 900 THEN 'success' ELSE 'timeout' END AS status,
    CASE WHEN delay < 900 THEN epoch_ms((t + delay) * 1000) END AS paid_ts
FROM ${payment_delays}

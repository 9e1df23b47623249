SELECT order_id, count(*) OVER whole AS event_count,
    epoch_ms(1000 * min(t) FILTER (event_type = 'create') OVER whole) AS first_create_ts,
    epoch_ms(1000 * min(t) FILTER (event_type = 'pay') OVER whole) AS first_pay_ts,
    event_type AS last_event_type, epoch_ms(1000 * t) AS last_ts
FROM ${valid_orders}
WINDOW whole AS (PARTITION BY order_id)
QUALIFY row_number() OVER (whole ORDER BY t DESC, event_id DESC) = 1

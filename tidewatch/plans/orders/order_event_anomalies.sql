WITH steps AS (
    SELECT *, lag(event_type) OVER in_order AS previous_type,
        t - max(t) FILTER (event_type = 'create')
            OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS age
    FROM ${valid_orders}
    WHERE event_type IN ('create', 'pay')
    WINDOW in_order AS (PARTITION BY order_id ORDER BY t, event_id)
)
SELECT event_id, order_id, epoch_ms(t * 1000) AS ts,
    CASE
        WHEN event_type = 'create' THEN CASE WHEN age IS NOT NULL THEN 'repeat_create' END
        WHEN age IS NULL THEN 'orphan_pay'
        WHEN previous_type = 'pay' THEN 'extra_pay'
        WHEN age >= 900 THEN 'late_pay'
    END AS anomaly,
    age AS seconds_since_create
FROM steps
WHERE anomaly IS NOT NULL

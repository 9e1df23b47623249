-- Each creation with the seconds until the first payment after it, if there is one.
SELECT creation.event_id, creation.order_id, creation.t, min(payment.t) - creation.t AS delay
FROM ${valid_orders} AS creation
LEFT JOIN ${valid_orders} AS payment
    ON payment.order_id = creation.order_id AND payment.event_type = 'pay'
    AND (payment.t, payment.event_id) > (creation.t, creation.event_id)
WHERE creation.event_type = 'create'
GROUP BY creation.event_id, creation.order_id, creation.t

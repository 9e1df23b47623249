-- Order steps with an order and a valid time, t in epoch seconds.
SELECT event_id, order_id, event_type, event_time AS t
FROM order_events
WHERE order_id IS NOT NULL AND event_time BETWEEN 946684800 AND 4102444799

-- Typed shopper actions with a valid time, t in epoch seconds.
SELECT event_id, user_id, item_id, category_id, behavior, event_time AS t
FROM behavior_events
WHERE event_time BETWEEN 946684800 AND 4102444799

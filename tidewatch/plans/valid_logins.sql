-- Login attempts with a user and a valid time, t in epoch milliseconds.
SELECT event_id, user_id, ip, event_type, event_time AS t
FROM login_events
WHERE user_id IS NOT NULL AND event_time BETWEEN 946684800000 AND 4102444799999

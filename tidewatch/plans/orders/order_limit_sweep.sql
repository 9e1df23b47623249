SELECT limit_minutes, count(*) FILTER (delay < 60 * limit_minutes) AS success_count,
    count(event_id) - success_count AS timeout_count, timeout_count / nullif(count(event_id), 0) AS timeout_rate
FROM (SELECT unnest([1, 5, 10, 15, 30, 60, 120]) AS limit_minutes)
LEFT JOIN ${payment_delays} ON true
GROUP BY limit_minutes

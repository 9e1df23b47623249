WITH counts AS ${item_window_counts}, gains AS (
    SELECT now.*, coalesce(past.view_count, 0) AS previous_count, now.view_count - previous_count AS gain
    FROM counts AS now
    LEFT JOIN counts AS past ON past.item_id = now.item_id AND past.window_end = now.window_end - INTERVAL 1 HOUR
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INTEGER AS rank,
    item_id, view_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 3

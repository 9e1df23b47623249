SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count(DISTINCT event_id) DESC, item_id)::INTEGER AS rank,
    item_id, count(DISTINCT event_id) AS view_count
FROM ${action_views_by_window}
WHERE item_id IS NOT NULL
GROUP BY window_end, item_id
QUALIFY rank <= 3

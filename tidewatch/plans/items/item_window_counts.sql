SELECT item_id, window_end, count(*) AS view_count
FROM ${action_views_by_window}
WHERE item_id IS NOT NULL
GROUP BY item_id, window_end

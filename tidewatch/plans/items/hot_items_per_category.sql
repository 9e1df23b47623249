SELECT window_end, category_id,
    row_number() OVER (PARTITION BY window_end, category_id ORDER BY count(*) DESC, item_id)::INTEGER AS rank,
    item_id, count(*) AS view_count
FROM ${action_views_by_window}
WHERE category_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY window_end, category_id, item_id
QUALIFY rank <= 3

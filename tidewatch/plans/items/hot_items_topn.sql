SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id)::INTEGER AS rank,
    item_id, count(*) AS view_count
FROM ${line_views_by_window}
WHERE origin = 'file'
GROUP BY window_end, item_id
QUALIFY rank <= 3

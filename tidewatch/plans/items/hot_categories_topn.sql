SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, category_id)::INTEGER AS rank,
    category_id, count(*) AS view_count, count(DISTINCT item_id) AS item_count,
    count(*) / sum(count(*)) OVER (PARTITION BY window_end) AS view_share
FROM ${action_views_by_window}
WHERE category_id IS NOT NULL
GROUP BY window_end, category_id
QUALIFY rank <= 3

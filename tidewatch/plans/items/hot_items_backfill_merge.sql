WITH history AS ${history_ranking}, views AS (
    SELECT window_end, item_id, false AS is_new FROM ${action_views_by_window} WHERE item_id IS NOT NULL
    UNION ALL
    SELECT window_end, item_id, true FROM ${line_views_by_window} WHERE origin = 'file'
), recount AS (
    SELECT window_end,
        row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id)::INTEGER AS rank,
        item_id, count(*) AS view_count, count(*) FILTER (is_new) AS added_count
    FROM views
    WHERE window_end IN (SELECT window_end FROM views WHERE is_new)
    GROUP BY window_end, item_id
    QUALIFY rank <= 3
)
SELECT recount.*, history.rank AS previous_rank
FROM recount LEFT JOIN history USING (window_end, item_id)
